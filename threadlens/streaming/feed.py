"""Streaming sources and the event-time hourly counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadlens import schemas
from threadlens.functions.text import lower_ascii
from threadlens.operators.feed import drop_tombstones
from threadlens.operators.stopwords import StopList
from threadlens.operators.words import noun_occurrences, word_occurrences

EVENT_TIME = "event_time"


def read_feed_stream(spark: SparkSession, source_path: str, files_per_trigger: int = 1,
                     fmt: str = "parquet") -> DataFrame:
    """Feed records arriving as files under ``source_path``, oldest files first.

    Adds ``event_time``, the creation time as a timestamp, for watermarks
    and windows.
    """
    reader = (spark.readStream.schema(schemas.FEED)
              .option("maxFilesPerTrigger", files_per_trigger).format(fmt))
    if fmt == "json":
        reader = reader.option("multiLine", "false")
    stream = reader.load(source_path)
    return stream.withColumn(EVENT_TIME, F.timestamp_seconds("created_utc"))


def hourly_counts(stream: DataFrame, stop_words: StopList | Sequence[str], delay: str = "7 days",
                  lexicon: DataFrame | None = None, community: str | None = None,
                  by_community: bool = True) -> DataFrame:
    """Word (or noun) occurrences per community and event-time hour, as comments arrive.

    In append mode each (hour, word) row is emitted once, final, when the
    watermark passes the end of the hour. The watermark after a micro-batch
    is the latest creation time seen minus ``delay``; a record is dropped as
    late when its hour ended at or before the watermark of the batch before
    its own. Re-deliveries and edits count as delivered.

    Spark applies filters that do not involve event time (tombstones,
    ``community``) before it tracks the watermark, so event time follows the
    records that pass them: with ``community`` set, the hours of that
    community close as its own comments move forward.
    """
    df = stream.withWatermark(EVENT_TIME, delay)
    df = drop_tombstones(df).withColumn("community", lower_ascii("community"))
    if community is not None:
        df = df.where(F.col("community") == community.lower())
    keep = [EVENT_TIME, "community"] if by_community else [EVENT_TIME]
    if lexicon is None:
        occurrences = word_occurrences(df, stop_words, "body", keep)
    else:
        occurrences = noun_occurrences(df, stop_words, lexicon, "body", keep)
    groups = [F.window(EVENT_TIME, "1 hour")] + (["community"] if by_community else [])
    counts = occurrences.groupBy(*groups, "word").agg(F.count(F.lit(1)).alias("count"))
    cols = (["community"] if by_community else []) + [
        F.col("window.start").alias("hour_start"), "word", "count"]
    return counts.select(*cols)


def run_available(query_writer, checkpoint_path: str) -> StreamingQuery:
    """Start a stream that processes everything available now, and wait for it."""
    query = (query_writer.option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def append_to_parquet(df: DataFrame, sink_path: str, checkpoint_path: str,
                      partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append final rows to a Parquet folder.

    The file sink commits each micro-batch in its metadata log, so a restart
    from the checkpoint never leaves a row twice in what readers see.
    """
    writer = df.writeStream.outputMode("append").format("parquet").option("path", sink_path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return run_available(writer, checkpoint_path)
