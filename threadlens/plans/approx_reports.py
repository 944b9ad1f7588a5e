"""Approximate reports: bounded memory and a stated error, for very large feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.text import text_length
from threadlens.operators.sketches import heavy_hitters
from threadlens.plans.common import comment_words, current_comments


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent non-stop words with estimates within 0.001 N, never below the count."""
    words = comment_words(spark, tables_dir, [])
    return heavy_hitters(words, "word", k, eps=0.001, delta=0.01, support=0.002)


def approx_distinct_words_hourly(spark: SparkSession, tables_dir: str,
                                 rsd: float = 0.01) -> DataFrame:
    """Distinct words per community and hour by HyperLogLog++ (relative standard error ``rsd``)."""
    words = comment_words(spark, tables_dir, ["community", "hour_start"])
    return (words.groupBy("community", "hour_start")
            .agg(F.approx_count_distinct("word", rsd).cast("long").alias("estimate")))


def approx_comment_length_quantiles(spark: SparkSession, tables_dir: str,
                                    accuracy: int = 10_000) -> DataFrame:
    """Exact comment counts with median and 95th-percentile lengths within 1/``accuracy`` in rank."""
    comments = current_comments(spark, tables_dir, ["community", "body"])
    q = F.percentile_approx(text_length("body"), [0.5, 0.95], accuracy)
    return (comments.groupBy("community")
            .agg(F.count(F.lit(1)).alias("comments"), q.alias("_q"))
            .select("community", "comments", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p95")))
