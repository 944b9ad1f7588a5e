"""Streaming jobs. Each reads arriving feed files from ``source_path`` and keeps its
progress in ``checkpoint_path``; calling a job again with the same paths
resumes where the last run stopped and processes only new files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.text import TOMBSTONES, is_blank, lower_ascii
from threadlens.functions.time import epoch_seconds, hour_label, hour_start, utc_day
from threadlens.operators.collector import LANDING_FIELDS, sanitize_fields, stringify
from threadlens.operators.feed import drop_tombstones, latest_versions
from threadlens.operators.ranking import top_k
from threadlens.operators.stopwords import StopList
from threadlens.operators.words import count_words, noun_occurrences, word_occurrences
from threadlens.sources import landing, publish
from threadlens.sources.tables import bounded_broadcast
from threadlens.streaming.feed import (append_to_parquet, hourly_counts,
                                       read_feed_stream, run_available)


HOURLY_COUNTS_DDL = "community string, hour_start timestamp, word string, count bigint"
TOTALS_DDL = "community string, word string, count bigint"
LATEST_DDL = ("community string, created_utc double, id string, link_id string, body string, "
              "score bigint, received_at timestamp")


def hourly_word_counts(spark: SparkSession, source_path: str, stop_words: StopList | Sequence[str],
                       sink_path: str, checkpoint_path: str, delay: str = "7 days",
                       files_per_trigger: int = 1) -> DataFrame:
    """Words per community and event-time hour; each row final when emitted."""
    stream = read_feed_stream(spark, source_path, files_per_trigger)
    append_to_parquet(hourly_counts(stream, stop_words, delay), sink_path, checkpoint_path)
    return publish.read_back(spark, sink_path, HOURLY_COUNTS_DDL)


def hourly_top_nouns(spark: SparkSession, source_path: str, stop_words: StopList | Sequence[str],
                     lexicon: DataFrame, community: str, table_path: str,
                     checkpoint_path: str, k: int = 100, delay: str = "7 days",
                     files_per_trigger: int = 1) -> DataFrame:
    """Per closed event-time hour, the ``k`` top nouns of one community, one partition per hour.

    Noun counts are emitted once per hour when it closes; each micro-batch
    ranks the hours it closed and publishes them with dynamic partition
    overwrite, so replaying a batch after a failure rewrites the same hours.
    """
    stream = read_feed_stream(spark, source_path, files_per_trigger)
    counts = hourly_counts(stream, stop_words, delay, lexicon, community, by_community=False)

    def publish_closed_hours(batch: DataFrame, batch_id: int) -> None:
        ranked = top_k(batch, k, ["hour_start"]).withColumn(
            "hour", hour_label(epoch_seconds("hour_start")))
        publish.publish(ranked.select("hour_start", "word", "count", "rank", "hour"),
                        table_path, ["hour"])

    run_available(counts.writeStream.outputMode("append").foreachBatch(publish_closed_hours),
                  checkpoint_path)
    return publish.read_back(spark, table_path, "hour_start timestamp, word string, count bigint, "
                             "rank int, hour string").drop("hour")


def feed_to_landing(spark: SparkSession, source_path: str, tracked: DataFrame,
                    landing_path: str, checkpoint_path: str,
                    files_per_trigger: int = 1) -> DataFrame:
    """Land arriving records of active tracked communities as sanitized text rows.

    Rows are written as CSV with a header, one folder per community and
    created hour. The file sink's commit log makes a restart add no file twice.
    """
    stream = read_feed_stream(spark, source_path, files_per_trigger)
    active = bounded_broadcast(tracked.where(F.col("active"))
                               .select(lower_ascii("community").alias("community")).distinct())
    rows = (stream.withColumn("community", lower_ascii("community"))
            .join(active, "community")
            .withColumn("hour", hour_label("created_utc")))
    collector_rows = rows.select(F.col("created_utc").alias("time"),
                                 F.col("id").alias("comment_id"), "link_id",
                                 F.col("body").alias("comment"), "score", "community", "hour")
    text = sanitize_fields(stringify(collector_rows))
    writer = (text.select("community", "hour", *LANDING_FIELDS).writeStream
              .outputMode("append").format("csv").option("path", landing_path)
              .options(**landing.CSV_WRITE_OPTIONS).partitionBy("community", "hour"))
    run_available(writer, checkpoint_path)
    schema = ("time string, comment_id string, link_id string, comment string, score string, "
              "community string, hour string")
    return (landing.read_landing(spark, landing_path, schema, keep_empty=True)
            .select("community", "hour", *LANDING_FIELDS))


def _stored(spark: SparkSession, path: str, ddl: str, upto: int | None = None) -> DataFrame | None:
    """Rows of the latest base version and of the batches after it, or None if there are none.

    With ``upto``, only base versions before that batch and batches up to it count.
    """
    columns = spark.createDataFrame([], ddl).columns
    base = publish.read_if_written(spark, f"{path}/base", f"{ddl}, v int")
    whole = publish.read_if_written(spark, f"{path}/folded", "v int")
    deltas = publish.read_if_written(spark, f"{path}/deltas", f"{ddl}, batch int")
    if whole is not None and upto is not None:
        whole = whole.where(F.col("v") < upto)
    last = whole.agg(F.max("v")).first()[0] if whole is not None else None
    parts = [] if last is None else [base.where(F.col("v") == last).select(*columns)]
    if deltas is not None:
        newer = deltas.where(F.col("batch") > (-1 if last is None else last))
        parts.append((newer if upto is None else newer.where(F.col("batch") <= upto)).select(*columns))
    return reduce(DataFrame.unionByName, parts) if parts else None


def _store(rows: DataFrame, batch_id: int, path: str, ddl: str, merge: Callable[[DataFrame], DataFrame],
           fold_every: int) -> None:
    """Write a batch as partition ``batch=<id>`` of the deltas; a replayed batch rewrites its own.

    Every ``fold_every`` batches, ``merge`` folds base and deltas into a new base version. What it
    reads stays in place, so a fold that is interrupted loses nothing: its batch is replayed. A
    version counts once it is listed in ``folded``, which happens after all of it is written.
    """
    (rows.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{path}/deltas"))
    if (batch_id + 1) % fold_every == 0:
        stored = _stored(rows.sparkSession, path, ddl, upto=batch_id)
        if stored is not None:
            merge(stored).write.mode("overwrite").parquet(f"{path}/base/v={batch_id}")
            rows.sparkSession.range(1).select(F.lit(batch_id).alias("v")).write.mode("append").parquet(f"{path}/folded")


def merge_latest(batch: DataFrame, batch_id: int, table_path: str, fold_every: int = 16) -> None:
    """Merge a batch of deliveries into the table that ``current_versions`` reads.

    A batch costs what it holds, not the size of the table. Merging it twice changes nothing.
    """
    incoming = batch.where(F.col("id").isNotNull()).select(
        "community", "created_utc", "id", "link_id", "body", "score", "received_at"
    ).withColumn("community", lower_ascii("community"))
    _store(latest_versions(incoming), batch_id, table_path, LATEST_DDL, latest_versions, fold_every)


def current_versions(spark: SparkSession, table_path: str) -> DataFrame:
    """The version of each comment with the latest ``received_at`` (see ``merge_latest``)."""
    stored = _stored(spark, table_path, LATEST_DDL)
    return spark.createDataFrame([], LATEST_DDL) if stored is None else latest_versions(stored)


def latest_comment_upsert(spark: SparkSession, source_path: str, table_path: str,
                          checkpoint_path: str, files_per_trigger: int = 1) -> DataFrame:
    """Keep a table of the current version of every comment up to date from the stream."""
    stream = read_feed_stream(spark, source_path, files_per_trigger)
    run_available(stream.writeStream.foreachBatch(
        lambda batch, batch_id: merge_latest(batch, batch_id, table_path)), checkpoint_path)
    return current_versions(spark, table_path)


def tombstone_rate(spark: SparkSession, source_path: str, table_path: str, stats_path: str,
                   checkpoint_path: str, files_per_trigger: int = 1) -> DataFrame:
    """Per community and hour: comments, and how many are deleted, removed or empty.

    New deliveries are merged into the current-version table; the statistics are then computed
    from it once and replace those in ``stats_path``.
    """
    current = latest_comment_upsert(spark, source_path, table_path, checkpoint_path, files_per_trigger)
    body = F.col("body")
    stats = (current.withColumn("hour_start", hour_start("created_utc"))
             .groupBy("community", "hour_start").agg(
                 F.count(F.lit(1)).alias("total"),
                 F.count(F.when(body == TOMBSTONES[0], 1)).alias("deleted"),
                 F.count(F.when(body == TOMBSTONES[1], 1)).alias("removed"),
                 F.count(F.when(body.isNull() | is_blank(body), 1)).alias("empty")))
    publish.write_parquet(stats, stats_path)
    return publish.read_back(spark, stats_path, "community string, hour_start timestamp, total bigint, "
                                                "deleted bigint, removed bigint, empty bigint")


def arrival_lag(spark: SparkSession, source_path: str, sink_path: str, checkpoint_path: str,
                late_seconds: int = 3600, files_per_trigger: int = 1) -> DataFrame:
    """Per community and UTC creation day: deliveries, late deliveries and the largest lag.

    Every delivered record counts, however late, re-deliveries and edits included. So there is no
    watermark: each micro-batch writes its own counts as partition ``batch=<id>`` (a replayed batch
    rewrites it), and reading adds them up. Records without a creation time have no day or lag and
    are left out.
    """
    def count(batch: DataFrame, batch_id: int) -> None:
        lag = epoch_seconds("received_at") - F.col("created_utc")
        per_day = (batch.where("created_utc is not null")
                   .groupBy(lower_ascii("community").alias("community"),
                                 utc_day("created_utc").alias("day"))
                   .agg(F.count(F.lit(1)).alias("rows"),
                        F.count(F.when(lag > late_seconds, 1)).alias("late_rows"),
                        F.max(lag).alias("max_lag_seconds")))
        (per_day.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(sink_path))

    run_available(read_feed_stream(spark, source_path, files_per_trigger).writeStream.foreachBatch(count),
                  checkpoint_path)
    counts = publish.read_if_written(spark, sink_path, "community string, day date, rows bigint, late_rows bigint, "
                                                "max_lag_seconds double, batch bigint")
    if counts is None:
        return spark.createDataFrame([], "community string, day date, rows bigint, late_rows bigint, "
                                         "max_lag_seconds double")
    return counts.groupBy("community", "day").agg(
        F.sum("rows").alias("rows"), F.sum("late_rows").alias("late_rows"),
        F.max("max_lag_seconds").alias("max_lag_seconds"))


def _version_changes(comments: DataFrame) -> DataFrame:
    """What a batch changes: each comment's earlier version with sign -1, its latest with 1.

    ``deliveries`` holds all versions of a comment that has any in this batch, with ``order`` falling
    from batch to batch. Of versions received at the same time, the first to arrive counts.
    """
    this_batch = F.array_min(F.transform("deliveries", lambda d: d["order"]))
    both = comments.select(
        F.array_max("deliveries").alias("latest"),
        F.array_max(F.filter("deliveries", lambda d: d["order"] > this_batch)).alias("before"))
    changed = both.where(~F.col("latest").eqNullSafe(F.col("before")))
    signed = [F.struct(*[F.col(version)[name].alias(name) for name in ("community", "created_utc", "body")],
                       F.lit(sign).cast("long").alias("sign")) for version, sign in (("before", -1), ("latest", 1))]
    return changed.select(F.inline(F.array(*signed)))


def _net_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("community", "hour_start", "word").agg(F.sum("count").alias("count")).where("count != 0")


def live_noun_counts(spark: SparkSession, source_path: str, stop_words: StopList | Sequence[str],
                     lexicon: DataFrame, table_path: str, checkpoint_path: str,
                     files_per_trigger: int = 1, fold_every: int = 16) -> DataFrame:
    """Nouns per community and hour of the latest version of each comment, as versions stream in.

    A later version takes back the nouns of the one before it, also from another hour or community.
    The stream's state remembers the versions of each comment, so a batch costs what it holds
    and no delivery is too late. Each batch writes the changes that it makes as a partition of its
    own; a replayed batch rewrites the same changes. ``current_noun_counts`` adds them up at any time.
    """
    # In a stream the current time is that of the batch, also when the batch is replayed.
    delivery = F.struct("received_at", (-F.unix_micros(F.current_timestamp())).alias("order"),
                        lower_ascii("community").alias("community"), "created_utc", "body")
    comments = (read_feed_stream(spark, source_path, files_per_trigger).where("id is not null")
                .select("id", delivery.alias("delivery"))
                .groupBy("id").agg(F.collect_set("delivery").alias("deliveries")))

    def count(batch: DataFrame, batch_id: int) -> None:
        alive = drop_tombstones(_version_changes(batch)).withColumn("hour_start", hour_start("created_utc"))
        nouns = noun_occurrences(alive, stop_words, lexicon, "body", ["community", "hour_start", "sign"])
        _store(_net_counts(nouns.withColumnRenamed("sign", "count")), batch_id, table_path, HOURLY_COUNTS_DDL,
               _net_counts, fold_every)

    run_available(comments.writeStream.outputMode("update").foreachBatch(count), checkpoint_path)
    return current_noun_counts(spark, table_path)


def current_noun_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The counts that ``live_noun_counts`` has stored so far."""
    stored = _stored(spark, table_path, HOURLY_COUNTS_DDL)
    return spark.createDataFrame([], HOURLY_COUNTS_DDL) if stored is None else _net_counts(stored)


def _total(counts: DataFrame) -> DataFrame:
    return counts.groupBy("community", "word").agg(F.sum("count").alias("count"))


def incremental_landing_counts(spark: SparkSession, landing_path: str,
                               stop_words: StopList | Sequence[str], totals_path: str,
                               checkpoint_path: str, files_per_trigger: int | None = None,
                               compact_every: int = 16, bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Count words of newly landed files only, merging them into stored totals.

    The file source records every processed file in the checkpoint, so a
    restarted run skips files already counted. The landing folder is laid
    out as ``community=<name>/...``. Each micro-batch writes only its own
    counts, as partition ``batch=<id>`` of the deltas (a replayed batch
    rewrites the same partition, so nothing counts twice); every
    ``compact_every`` batches the deltas are folded into a new base version
    ``v=<id>``. The totals are the latest base plus the deltas after it, so a
    batch costs what it reads, not the size of the totals.

    Landing files are small and many, so a micro-batch takes files of
    ``bytes_per_trigger`` in all, unless ``files_per_trigger`` gives a number.
    """
    limit = (("maxBytesPerTrigger", bytes_per_trigger) if files_per_trigger is None
             else ("maxFilesPerTrigger", files_per_trigger))
    schema = ("time string, comment_id string, link_id string, comment string, score string, "
              "community string")
    files = (spark.readStream.options(**landing.CSV_READ_OPTIONS).schema(schema)
             .option(*limit).csv(landing_path))

    def merge(batch: DataFrame, batch_id: int) -> None:
        comments = batch.where(F.col("comment").isNotNull()
                               & ~F.col("comment").isin(list(TOMBSTONES)))
        delta = count_words(word_occurrences(comments, stop_words, "comment", ["community"]),
                            ["community"])
        _store(delta, batch_id, totals_path, TOTALS_DDL, _total, compact_every)

    run_available(files.writeStream.foreachBatch(merge), checkpoint_path)
    stored = _stored(spark, totals_path, TOTALS_DDL)
    return spark.createDataFrame([], TOTALS_DDL) if stored is None else _total(stored)
