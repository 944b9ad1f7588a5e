"""Keeping stored data over the years: erasing deleted comments, and merging old hourly lists into daily ones."""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.text import is_tombstone, lower_ascii, sanitize
from threadlens.functions.time import epoch_seconds, hour_label, utc_timestamp_literal
from threadlens.operators.feed import distinct_deliveries, latest_versions
from threadlens.operators.ranking import top_k
from threadlens.operators.words import count_words
from threadlens.plans.common import comment_nouns, current_comments, with_hour
from threadlens.session import work_dir
from threadlens.sources import publish
from threadlens.sources.tables import read_feed

ARRIVALS_DDL = "id string, received_at timestamp, comment string, community string, hour string"
ARRIVAL_PARTS = ["community", "hour"]

PERIODS_DDL = "community string, period string, period_start timestamp, word string, count bigint, hours bigint, day date"


def land_arrivals(spark: SparkSession, tables_dir: str, path: str, before: str | dt.datetime) -> None:
    """Land all versions of comments that arrived before a time, by community and UTC hour of arrival."""
    arrived = read_feed(spark, tables_dir).where(F.col("received_at") < utc_timestamp_literal(before))
    publish.publish(distinct_deliveries(arrived).select(
        "id", "received_at", sanitize("body").alias("comment"), lower_ascii("community").alias("community"),
        hour_label(epoch_seconds("received_at")).alias("hour")), path, ARRIVAL_PARTS)


def read_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """The landed versions: community, id, received_at, comment."""
    return publish.read_back(spark, path, ARRIVALS_DDL).where("id is not null").select(
        "community", "id", "received_at", "comment")


def deleted_comments(feed: DataFrame) -> DataFrame:
    """Ids of comments whose current version says that they were deleted or removed."""
    return latest_versions(feed.select("id", "received_at", is_tombstone("body").alias("deleted"))).where(
        "deleted").select("id")


def erase_comments(spark: SparkSession, path: str, ids: DataFrame) -> None:
    """Erase all landed versions of the comments ``ids``, in whatever hour they lie.

    Only folders that hold such comments are written again. A folder that would lose all its rows
    keeps one without an id, so that it is replaced in the same write as the others.
    """
    root = work_dir(spark, "erase")
    landed = publish.read_back(spark, path, ARRIVALS_DDL)
    ids.select("id").distinct().write.parquet(f"{root}/ids")
    ids = publish.read_back(spark, f"{root}/ids", "id string")
    touched = landed.join(ids, "id", "left_semi").select(*ARRIVAL_PARTS).distinct()
    touched.write.parquet(f"{root}/touched")
    touched = publish.read_back(spark, f"{root}/touched", "community string, hour string")
    kept = landed.join(touched, ARRIVAL_PARTS, "left_semi").join(ids, "id", "left_anti").select(*landed.columns)
    kept.write.parquet(f"{root}/kept")
    kept = publish.read_back(spark, f"{root}/kept", ARRIVALS_DDL)
    emptied = touched.join(kept, ARRIVAL_PARTS, "left_anti")
    publish.publish(kept.unionByName(emptied, allowMissingColumns=True), path, ARRIVAL_PARTS)


def erase_deleted_comments(spark: SparkSession, tables_dir: str, path: str | None = None,
                           landed_before: str = "2024-03-20 00:00:00") -> DataFrame:
    """Land the feed as it stood at a time, then erase what has been deleted since; returns what is left."""
    path = path or work_dir(spark, "arrivals")
    land_arrivals(spark, tables_dir, path, landed_before)
    erase_comments(spark, path, deleted_comments(read_feed(spark, tables_dir)))
    return read_arrivals(spark, path)


def publish_hours(spark: SparkSession, tables_dir: str, path: str, k: int = 100) -> None:
    """Publish the ``k`` most frequent nouns of each community and UTC hour, in one folder per day."""
    comments = with_hour(current_comments(spark, tables_dir, ["community", "created_utc", "body"]))
    keys = ["community", "hour_start"]
    lists = top_k(count_words(comment_nouns(spark, tables_dir, keys, comments), keys), k, keys, rank_col=None)
    publish.publish(lists.select(
        "community", F.lit("hour").alias("period"), F.col("hour_start").alias("period_start"), "word", "count",
        F.lit(1).cast("long").alias("hours"), F.to_date("hour_start").alias("day")), path, ["day"])


def roll_up_hours(spark: SparkSession, path: str, before: str | dt.date) -> None:
    """Replace the hourly lists of the UTC days before a date by one list per community and day.

    The new days are first written in full to ``<path>_rolled``, then they replace the folders of
    their days. If a run stops between the two, the next one takes days that are gone from the table
    from there. Hours published after their day was rolled up are added to it by the next run.
    """
    staged = f"{path}_rolled"
    table = publish.read_back(spark, path, PERIODS_DDL)
    left_over = publish.read_if_written(spark, staged, PERIODS_DDL)
    if left_over is not None:
        publish.publish(left_over.join(table.select("day").distinct(), "day", "left_anti").select(*table.columns),
                        path, ["day"])
        table = publish.read_back(spark, path, PERIODS_DDL)
    old = table.where(F.col("day") < F.lit(str(before)).cast("date"))
    open_days = old.where("period = 'hour'").select("day").distinct()
    days = old.join(open_days, "day", "left_semi").groupBy("community", "day", "word").agg(
        F.sum("count").alias("count"), F.sum("hours").alias("hours"))
    publish.write_parquet(days.select(
        "community", F.lit("day").alias("period"), F.col("day").cast("timestamp").alias("period_start"), "word",
        "count", "hours", "day"), staged)
    rolled = publish.read_back(spark, staged, PERIODS_DDL)
    publish.publish(rolled, path, ["day"])
    publish.write_parquet(spark.createDataFrame([], PERIODS_DDL), staged)


def roll_up_old_hours(spark: SparkSession, tables_dir: str, path: str | None = None, table: str | None = None,
                      before: str = "2024-03-24") -> DataFrame:
    """Publish hourly noun lists, roll up the days before a date, and read days and hours from one catalog table."""
    path = path or work_dir(spark, "noun_periods")
    table = table or f"noun_periods_{zlib.crc32(path.encode()):08x}"
    publish_hours(spark, tables_dir, path)
    roll_up_hours(spark, path, before)
    publish.register(spark, table, path, PERIODS_DDL, ["day"])
    return spark.table(table).drop("day")
