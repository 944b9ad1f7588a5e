"""Reports over the whole comment feed: counts, rankings and activity.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame. Unless
stated otherwise a report reads the current version of each comment (the
row with the latest ``received_at``), drops tombstones and NULL bodies, and
lower-cases community names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.text import TOMBSTONES, lower_ascii, text_length
from threadlens.operators.ranking import global_rank, top_k
from threadlens.operators.words import count_words, positioned_words
from threadlens.plans.common import (HOT_COMMUNITY, STOP_LIST, comment_nouns, comment_words,
                                     current_comments, score_band, with_day, with_hour)
from threadlens.session import checkpoint_root, work_dir
from threadlens.sources.publish import read_back
from threadlens.sources.tables import stop_word_list


# ---------------------------------------------------------------- word counts

def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every non-stop word, per community."""
    words = comment_words(spark, tables_dir, ["community"])
    return count_words(words, ["community"]).select("community", "word", "count")


def rank_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-stop word with its count and a unique 1-based rank (count desc, word asc)."""
    counts = count_words(comment_words(spark, tables_dir, []))
    return global_rank(counts).select("word", "count", "rank")


def hourly_top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The top ``k`` words of every community and UTC hour at once."""
    words = comment_words(spark, tables_dir, ["community", "hour_start"])
    counts = count_words(words, ["community", "hour_start"])
    return (top_k(counts, k, ["community", "hour_start"])
            .select("community", "hour_start", "word", "count", "rank"))


def word_share_per_community(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Each community's top ``k`` words with their share of its word occurrences.

    The community total is a separate small aggregate joined back, rather than
    a window over the whole community, so a hot community is never sorted in
    one task.
    """
    counts = count_words(comment_words(spark, tables_dir, ["community"]), ["community"])
    totals = counts.groupBy("community").agg(F.sum("count").alias("_total"))
    top = top_k(counts, k, ["community"], rank_col=None)
    return (top.join(totals, "community")
            .select("community", "word", "count",
                    (F.col("count") / F.col("_total")).alias("share")))


def vocabulary_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept comments, word occurrences and distinct words per community and hour."""
    comments = with_hour(current_comments(spark, tables_dir, ["community", "created_utc", "body"]))
    per_hour = comments.groupBy("community", "hour_start").agg(F.count(F.lit(1)).alias("comments"))
    words = comment_words(spark, tables_dir, ["community", "hour_start"], comments=comments)
    per_word = count_words(words, ["community", "hour_start"])
    vocab = per_word.groupBy("community", "hour_start").agg(
        F.sum("count").alias("words"), F.count(F.lit(1)).alias("distinct_words"))
    return (per_hour.join(vocab, ["community", "hour_start"], "left")
            .select("community", "hour_start", "comments",
                    F.coalesce("words", F.lit(0)).cast("long").alias("words"),
                    F.coalesce("distinct_words", F.lit(0)).cast("long").alias("distinct_words")))


def new_words_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per community and day, the words first used that day (the first day itself excluded)."""
    words = comment_words(spark, tables_dir, ["community", "day"])
    daily = count_words(words, ["community", "day"])
    first = (daily.groupBy("community", "word")
             .agg(F.min(F.struct("day", "count")).alias("_first"))
             .select("community", "word", "_first.day", "_first.count"))
    community_start = daily.groupBy("community").agg(F.min("day").alias("_start"))
    return (first.join(community_start, "community")
            .where(F.col("day") > F.col("_start"))
            .select("community", "day", "word", "count"))


# ---------------------------------------------------------------- noun counts

def hourly_top_nouns(spark: SparkSession, tables_dir: str, community: str = HOT_COMMUNITY,
                     k: int = 100) -> DataFrame:
    """The top ``k`` nouns of every UTC hour of one community."""
    comments = with_hour(current_comments(
        spark, tables_dir, ["created_utc", "body"], where=lower_ascii("community") == community.lower()))
    counts = count_words(comment_nouns(spark, tables_dir, ["hour_start"], comments), ["hour_start"])
    return top_k(counts, k, ["hour_start"]).select("hour_start", "word", "count", "rank")


def community_top_nouns(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The top ``k`` nouns of every community over the whole span."""
    counts = count_words(comment_nouns(spark, tables_dir, ["community"]), ["community"])
    return top_k(counts, k, ["community"]).select("community", "word", "count", "rank")


def daily_top_nouns(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The top ``k`` nouns of every community and UTC day."""
    counts = count_words(comment_nouns(spark, tables_dir, ["community", "day"]),
                         ["community", "day"])
    return (top_k(counts, k, ["community", "day"])
            .select("community", "day", "word", "count", "rank"))


def thread_top_nouns(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The top ``k`` nouns of every thread (``link_id`` as given)."""
    comments = current_comments(spark, tables_dir, ["link_id", "body"])
    counts = count_words(comment_nouns(spark, tables_dir, ["link_id"], comments), ["link_id"])
    return top_k(counts, k, ["link_id"]).select("link_id", "word", "count", "rank")


def noun_counts_by_score_band(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Top ``k`` nouns of comments in each score band: negative, low, mid, high."""
    comments = current_comments(spark, tables_dir, ["score", "body"]).withColumn("band", score_band())
    counts = count_words(comment_nouns(spark, tables_dir, ["band"], comments), ["band"])
    return top_k(counts, k, ["band"]).select("band", "word", "count", "rank")


def trending_nouns(spark: SparkSession, tables_dir: str, community: str = HOT_COMMUNITY,
                   k: int = 10) -> DataFrame:
    """Per day, the ``k`` nouns of one community whose count rose most against the day before."""
    comments = with_day(current_comments(
        spark, tables_dir, ["created_utc", "body"], where=lower_ascii("community") == community.lower()))
    daily = count_words(comment_nouns(spark, tables_dir, ["day"], comments), ["day"])
    first_day = daily.agg(F.min("day").alias("_first"))
    yesterday = daily.select(F.date_add("day", 1).alias("day"), "word",
                             F.col("count").alias("yesterday"))
    compared = (daily.join(F.broadcast(first_day), F.col("day") > F.col("_first"))
                .join(yesterday, ["day", "word"], "left")
                .select("day", "word", F.col("count").alias("today"),
                        F.coalesce("yesterday", F.lit(0)).alias("yesterday"))
                .withColumn("rise", F.col("today") - F.col("yesterday"))
                .where(F.col("rise") > 0))
    order = [F.col("rise").desc(), F.col("word").asc()]
    return (top_k(compared, k, ["day"], order)
            .select("day", "word", "today", "yesterday", "rise", "rank"))


# ------------------------------------------------------------ comment activity

def comment_length_stats(spark: SparkSession, tables_dir: str,
                         long_threshold: int = 10_000) -> DataFrame:
    """Exact length statistics (code points) of current comments per community."""
    comments = current_comments(spark, tables_dir, ["community", "body"])
    length = text_length("body")
    return comments.groupBy("community").agg(
        F.count(F.lit(1)).alias("comments"),
        F.avg(length).alias("mean_length"),
        F.max(length).alias("max_length"),
        F.count(F.when(length > long_threshold, 1)).alias("long_comments"))


def community_activity_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments, threads, total score and tombstones per community and hour (all bodies)."""
    comments = with_hour(current_comments(
        spark, tables_dir, ["community", "created_utc", "link_id", "score", "body"],
        drop_dead=False))
    return comments.groupBy("community", "hour_start").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("link_id").alias("threads"),
        F.sum("score").alias("total_score"),
        F.count(F.when(F.col("body").isin(list(TOMBSTONES)), 1)).alias("deleted"))


def token_table(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Every kept word occurrence with its comment, community, hour and position.

    Written as Parquet partitioned by the UTC day of its hour, so later jobs
    over a few days read only those folders.
    """
    output_path = output_path or work_dir(spark, "token_table")
    stops = stop_word_list(spark, tables_dir, STOP_LIST)
    comments = with_day(with_hour(current_comments(spark, tables_dir,
                                                   ["community", "created_utc", "body"])))
    tokens = positioned_words(comments, stops, "body", ["id", "community", "hour_start", "day"],
                              keys=["id"])
    (tokens.select("id", "community", "hour_start", F.col("pos").cast("int").alias("pos"),
                   "word", "day")
     .write.mode("overwrite").partitionBy("day").parquet(output_path))
    ddl = "id string, community string, hour_start timestamp, pos int, word string, day date"
    return read_back(spark, output_path, ddl).drop("day")


# ------------------------------------------------------- jobs run on the feed

def feed_top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The word job on the feed table itself: the ``k`` most used non-stop words of current comments."""
    counts = count_words(comment_words(spark, tables_dir, []))
    return top_k(counts, k).select("word", "count", "rank")


def feed_top_nouns(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The noun job on the feed table itself: the ``k`` most used nouns of current comments."""
    counts = count_words(comment_nouns(spark, tables_dir, []))
    return top_k(counts, k).select("word", "count", "rank")


def thread_activity_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per thread and UTC hour: comments, communities, total score and tombstones (all bodies).

    Threads are ``link_id`` values as given; a few hot threads recur in many
    communities, which the per-task partial aggregates absorb.
    """
    comments = with_hour(current_comments(
        spark, tables_dir, ["community", "created_utc", "link_id", "score", "body"],
        drop_dead=False))
    return comments.groupBy("link_id", "hour_start").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("community").alias("communities"),
        F.sum("score").alias("total_score"),
        F.count(F.when(F.col("body").isin(list(TOMBSTONES)), 1)).alias("deleted"))


def hourly_noun_share_change(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per community and hour, the ``k`` nouns whose share rose most against the hour a day earlier.

    A noun's share is its occurrences over all noun occurrences of that
    community and hour. Only hours whose same hour one day earlier had nouns
    are compared; a noun absent then had share 0. Ties go by word. The
    per-hour counts feed four branches of the plan, so they are computed once
    and saved with ``checkpoint()``.
    """
    checkpoint_root(spark)
    counts = count_words(comment_nouns(spark, tables_dir, ["community", "hour_start"]),
                         ["community", "hour_start"]).checkpoint(eager=True)
    totals = counts.groupBy("community", "hour_start").agg(F.sum("count").alias("_total"))
    shares = (counts.join(totals, ["community", "hour_start"])
              .withColumn("share", F.col("count") / F.col("_total"))
              .select("community", "hour_start", "word", "share"))
    day_later = F.col("hour_start") + F.expr("INTERVAL 1 DAY")
    earlier = shares.select("community", day_later.alias("hour_start"), "word",
                            F.col("share").alias("previous_share"))
    compared_hours = totals.select("community", day_later.alias("hour_start"))
    compared = (shares.join(compared_hours, ["community", "hour_start"], "left_semi")
                .join(earlier, ["community", "hour_start", "word"], "left")
                .withColumn("previous_share", F.coalesce("previous_share", F.lit(0.0)))
                .withColumn("change", F.col("share") - F.col("previous_share"))
                .where(F.col("change") > 0))
    order = [F.col("change").desc(), F.col("word").asc()]
    return (top_k(compared, k, ["community", "hour_start"], order)
            .select("community", "hour_start", "word", "share", "previous_share", "change", "rank"))
