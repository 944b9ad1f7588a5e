"""Record-level jobs on the raw feed and the landing table.

Scans, filters, projections, validation and deduplication; each takes
``(spark, tables_dir)``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens import schemas
from threadlens.functions.text import is_blank
from threadlens.functions.time import epoch_seconds
from threadlens.operators.collector import stringify, strip_link_kind, to_collector_rows
from threadlens.operators.feed import (in_community, in_window, latest_versions,
                                       newest_per_group, normalize_community)
from threadlens.plans.common import HOT_COMMUNITY
from threadlens.session import work_dir
from threadlens.sources import landing
from threadlens.sources.publish import read_back
from threadlens.sources.tables import bounded_broadcast, read_feed, read_table


def feed_scan_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed record with the declared schema, values untouched."""
    return read_feed(spark, tables_dir).select(*schemas.FEED_COLUMNS)


def community_filter(spark: SparkSession, tables_dir: str,
                     community: str = HOT_COMMUNITY) -> DataFrame:
    """Rows of one community, ignoring ASCII case; repeats stay."""
    return in_community(read_feed(spark, tables_dir), community).select(
        "id", "created_utc", "received_at", "community")


def lookback_window(spark: SparkSession, tables_dir: str, as_of: str = "2024-03-20 00:00:00",
                    lookback_seconds: int = 7 * 86400) -> DataFrame:
    """Rows created in ``(as_of - lookback, as_of]``; repeats stay."""
    return in_window(read_feed(spark, tables_dir), as_of, lookback_seconds).select(
        "id", "created_utc", "received_at")


def newest_comments_per_community(spark: SparkSession, tables_dir: str,
                                  cap: int = 1000) -> DataFrame:
    """Each community's ``cap`` newest current comments, ranked 1..cap."""
    feed = read_feed(spark, tables_dir).select("id", "received_at", "community", "created_utc")
    current = normalize_community(latest_versions(feed))
    newest = newest_per_group(current, cap, ["community"], rank_col="rank")
    return newest.select("community", "id", "created_utc", F.col("rank").cast("int"))


def comment_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records as collector rows: time, comment_id, link_id, comment, score."""
    return to_collector_rows(read_feed(spark, tables_dir))


def stringify_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collector rows with every field as text, as the collector writes them."""
    return stringify(to_collector_rows(read_feed(spark, tables_dir)))


def link_id_strip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct thread id with the part after its kind prefix."""
    ids = read_feed(spark, tables_dir).select("link_id").distinct()
    return ids.select("link_id", strip_link_kind().alias("thread"))


def epoch_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run request, the Unix-second cutoff one lookback before its as-of time."""
    requests = read_table(spark, tables_dir, "run_requests").select("request_id", "community", "as_of")
    tracked = read_table(spark, tables_dir, "tracked_communities").select(
        "community", "lookback_seconds")
    joined = requests.join(bounded_broadcast(tracked), "community", "left")
    cutoff = epoch_seconds("as_of") - F.col("lookback_seconds").cast("double")
    return joined.select("request_id", cutoff.alias("cutoff"))


def feed_dedupe_latest(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                       table: str | None = None, buckets: int | None = None) -> DataFrame:
    """The current version of every comment, written as a catalog table bucketed by id.

    Bucketing by ``id`` keys the table: later joins or merges on ``id`` with
    the same bucket count read co-located files and skip the shuffle. Each
    run replaces the table (the merge of old and new versions is the
    ``latest_versions`` reduction over all deliveries).
    """
    output_path = output_path or work_dir(spark, "feed_latest")
    table = table or f"feed_latest_{uuid.uuid4().hex[:12]}"
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    latest = latest_versions(read_feed(spark, tables_dir))
    (latest.write.mode("overwrite").format("parquet").option("path", output_path)
     .bucketBy(buckets, "id").sortBy("id").saveAsTable(table))
    return spark.table(table).select(*schemas.FEED.fieldNames())


# The checks a feed record must pass, in order; the first failing one is the reason.
def rejection_reason():
    body, link, community = F.col("body"), F.col("link_id"), F.col("community")
    return (F.when(body.isNull(), "null_body")
            .when(is_blank(body), "blank_body")
            .when(~F.coalesce(link.rlike(r"^t3_[0-9a-z]+\z"), F.lit(False)), "bad_link_id")
            .when(community != F.lower(community), "odd_community_case")
            .when(F.col("created_utc") > epoch_seconds("received_at"), "future_time"))


def validate_feed(feed: DataFrame, quarantine_path: str) -> DataFrame:
    """Write failing records with their reason to ``quarantine_path``; return the rest unchanged."""
    checked = feed.withColumn("reason", rejection_reason())
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    return checked.where(F.col("reason").isNull()).drop("reason")


def feed_validation_quarantine(spark: SparkSession, tables_dir: str,
                               quarantine_path: str | None = None) -> DataFrame:
    """The feed records a job cannot use, with the first failing check, read from quarantine."""
    quarantine_path = quarantine_path or work_dir(spark, "feed_quarantine")
    validate_feed(read_feed(spark, tables_dir), quarantine_path)
    ddl = ("community string, created_utc double, id string, link_id string, body string, "
           "score bigint, received_at timestamp, reason string")
    return read_back(spark, quarantine_path, ddl).select("id", "received_at", "reason")


def landing_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed comment: the copy from the latest file, and how many files hold it."""
    rows = read_table(spark, tables_dir, "landing_comments")
    cols = ["comment_id", "time", "link_id", "comment", "score", "source_file"]
    merged = rows.groupBy("comment_id").agg(
        F.max_by(F.struct(*cols), "source_file").alias("_row"),
        F.count_distinct("source_file").alias("files"))
    return merged.select(*[F.col(f"_row.{c}").alias(c) for c in cols], "files")


def landing_quality_report(spark: SparkSession, tables_dir: str,
                           report_path: str | None = None) -> DataFrame:
    """Per landing file: valid, unparsable, tombstoned and empty rows.

    The report is written by the staging step, next to the staged and rejected rows.
    """
    base = work_dir(spark, "staging")
    report_path = report_path or f"{base}/quality"
    landing.stage(read_table(spark, tables_dir, "landing_comments"), f"{base}/staged",
                  f"{base}/rejected", report_path)
    return read_back(spark, report_path, "source_file string, rows bigint, bad_time bigint, "
                     "bad_score bigint, tombstones bigint, empty bigint, over_cap boolean")


def stage_landing_to_parquet(spark: SparkSession, tables_dir: str,
                             staging_path: str | None = None,
                             quarantine_path: str | None = None) -> DataFrame:
    """Typed Parquet staging of all landed rows; unparsable rows go to quarantine."""
    base = work_dir(spark, "staging")
    staged = landing.stage(read_table(spark, tables_dir, "landing_comments"),
                           staging_path or f"{base}/staged", quarantine_path or f"{base}/rejected",
                           f"{base}/quality")
    return staged.select("time", "comment_id", "link_id", "comment", "score", "source_file")
