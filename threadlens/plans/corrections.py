"""Correcting published hours after comments arrive late, change or are deleted.

An hour is first published from what has arrived by its end. Later its list of nouns may be out of
date. A correction computes all lists again and rewrites only the hours whose lists have changed.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.functions.text import lower_ascii, sanitize
from threadlens.functions.time import HOUR, epoch_seconds, hour_label
from threadlens.operators.feed import distinct_deliveries, drop_tombstones
from threadlens.operators.ranking import top_k
from threadlens.operators.words import count_words, noun_occurrences
from threadlens.plans.common import STOP_LIST
from threadlens.session import work_dir
from threadlens.sources import publish
from threadlens.sources.tables import read_feed, read_lexicon, stop_word_list

LISTS_DDL = "community string, word string, count bigint, run_hour string"
KEY = ["community", "run_hour"]


def _versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each version of a comment, with the end of its hour and the time it was replaced, if it was."""
    end = F.ceil(F.col("created_utc") / HOUR) * HOUR
    history = Window.partitionBy("id").orderBy("received_at")
    return distinct_deliveries(read_feed(spark, tables_dir)).select(
        "id", lower_ascii("community").alias("community"), end.alias("hour_end"), "body",
        epoch_seconds("received_at").alias("received"),
        epoch_seconds(F.lead("received_at").over(history)).alias("replaced"))


def hour_lists(spark: SparkSession, tables_dir: str, counted: Column, k: int = 100) -> DataFrame:
    """The ``k`` most frequent nouns of each community and hour, from the versions that are ``counted``.

    ``counted`` may test ``hour_end``, ``received`` and ``replaced`` (Unix seconds, NULL for the
    current version) and must hold for one version of a comment at most.
    """
    comments = _versions(spark, tables_dir).where(counted).select(
        "community", hour_label("hour_end").alias("run_hour"), sanitize("body").alias("body"))
    nouns = noun_occurrences(drop_tombstones(comments), stop_word_list(spark, tables_dir, STOP_LIST),
                             read_lexicon(spark, tables_dir), "body", KEY)
    return top_k(count_words(nouns, KEY), k, KEY, rank_col=None).select("community", "word", "count", "run_hour")


def known_at_hour_end() -> Column:
    """Versions that were current when their hour ended."""
    end = F.col("hour_end")
    return (F.col("received") <= end) & (F.col("replaced").isNull() | (F.col("replaced") > end))


def known_now() -> Column:
    """Versions that are current."""
    return F.col("replaced").isNull()


def publish_changed_hours(lists: DataFrame, path: str) -> DataFrame:
    """Make the table in ``path`` hold ``lists``, rewriting only hours that differ; returns those hours.

    ``lists`` covers all hours. An hour that has no list any more is emptied.
    """
    spark = lists.sparkSession
    work = work_dir(spark, "corrections")
    lists.write.parquet(f"{work}/lists")
    lists = publish.read_back(spark, f"{work}/lists", LISTS_DDL)
    signed = lists.withColumn("side", F.lit(1))
    before = publish.read_if_written(spark, path, LISTS_DDL)
    if before is not None:
        signed = signed.unionByName(before.withColumn("side", F.lit(-1)))
    signed.groupBy(*lists.columns).agg(F.sum("side").alias("side")).where("side != 0").select(
        "run_hour").distinct().write.parquet(f"{work}/changed")
    changed = publish.read_back(spark, f"{work}/changed", "run_hour string")
    publish.replace_runs(lists.join(changed, "run_hour", "left_semi").select(*lists.columns), changed, path)
    return changed


def republish_changed_hours(spark: SparkSession, tables_dir: str, path: str | None = None,
                            table: str | None = None) -> DataFrame:
    """Publish every hour as known at its end, then correct the table with all that has arrived since.

    Charts read the catalog table ``table``, which stays the same over all runs with the same
    ``path``. Each hour's first lists stay in ``<path>_first``. Returns the table's rows, each with
    its count in the first publication, or NULL if the word wasn't listed then.
    """
    path = path or work_dir(spark, "corrected_nouns")
    table = table or f"corrected_noun_counts_{zlib.crc32(path.encode()):08x}"
    first = hour_lists(spark, tables_dir, known_at_hour_end())
    publish.write_parquet(first, f"{path}_first")
    first = publish.read_back(spark, f"{path}_first", LISTS_DDL)
    for lists in (first, hour_lists(spark, tables_dir, known_now())):
        publish_changed_hours(lists, path)
        publish.register(spark, table, path, LISTS_DDL)
    return spark.table(table).join(first.withColumnRenamed("count", "first_count"), [*KEY, "word"], "left").select(
        *KEY, "word", "count", "first_count")
