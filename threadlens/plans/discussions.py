"""Discussions: stretches of a thread without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.functions.time import HOUR
from threadlens.operators.feed import drop_tombstones
from threadlens.operators.ranking import top_k
from threadlens.operators.words import count_words
from threadlens.plans.common import comment_nouns, current_comments


def thread_discussions(spark: SparkSession, tables_dir: str, pause: int = HOUR, k: int = 5) -> DataFrame:
    """Each thread's discussions, which end where no comment follows within ``pause`` seconds.

    Comments in one slot of ``pause`` seconds always belong together. So only slots are put in order,
    few for each thread however many comments it has, and nouns are counted by slot first. Deleted
    comments count, but have no nouns.
    """
    comments = current_comments(spark, tables_dir, ["link_id", "created_utc", "body"], drop_dead=False).withColumn(
        "slot", F.floor(F.col("created_utc") / pause))
    slots = comments.groupBy("link_id", "slot").agg(
        F.min("created_utc").alias("first"), F.max("created_utc").alias("last"), F.count("*").alias("comments"))
    thread = Window.partitionBy("link_id").orderBy("slot")
    opens = F.coalesce(F.col("first") - F.lag("last").over(thread) > pause, F.lit(True))
    placed = slots.withColumn("opened", F.when(opens, F.col("first"))).withColumn(
        "started", F.last("opened", ignorenulls=True).over(thread))

    keys = ["link_id", "started"]
    by_slot = count_words(comment_nouns(spark, tables_dir, ["link_id", "slot"], drop_tombstones(comments)),
                          ["link_id", "slot"])
    counts = by_slot.join(placed.select("slot", *keys), ["link_id", "slot"]).groupBy(*keys, "word").agg(
        F.sum("count").alias("count"))
    nouns = top_k(counts, k, keys).groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("rank", "word"))).alias("top"))
    found = placed.groupBy(*keys).agg(F.max("last").alias("ended"), F.sum("comments").alias("comments"))
    return found.join(nouns, keys, "left").select(
        "link_id", F.timestamp_seconds("started").alias("started"), F.timestamp_seconds("ended").alias("ended"),
        "comments", F.coalesce(F.col("top.word"), F.array().cast("array<string>")).alias("nouns"))
