"""Declared schemas of the data the jobs read and write."""

from pyspark.sql import types as T

# Raw comment records as delivered by the feed.
FEED = T.StructType([
    T.StructField("community", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("id", T.StringType()),
    T.StructField("link_id", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

FEED_COLUMNS = ["community", "created_utc", "id", "link_id", "body", "score"]

# Collector rows: the five fields a run lands, typed.
COMMENTS = T.StructType([
    T.StructField("time", T.DoubleType()),
    T.StructField("comment_id", T.StringType()),
    T.StructField("link_id", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("score", T.LongType()),
])

LANDING_COLUMNS = ["time", "comment_id", "link_id", "comment", "score"]

# A landing snapshot: every field is text.
LANDING = T.StructType([T.StructField(c, T.StringType()) for c in LANDING_COLUMNS])

# Word frequencies as published.
WORD_COUNTS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()),
])
