"""Ordering words by frequency: top-k per group and a full distributed rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.session import checkpoint_root


def by_count_then_word(count: str = "count", word: str = "word") -> list[Column]:
    """Count descending, then word ascending by code point (Spark compares UTF-8 bytes)."""
    return [F.col(count).desc(), F.col(word).asc()]


def top_k(df: DataFrame, k: int | str, by: Sequence[str] = (),
          order: Sequence[Column] | None = None, rank_col: str | None = "rank",
          bound: int | None = None) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, with a 1-based rank.

    For a literal ``k`` Spark plans a partial per-group limit before the
    shuffle, so each task forwards at most ``k`` rows per group and a hot
    group costs no more than a small one. ``k`` may also name a column that
    holds a per-group limit; a literal ``bound`` on it keeps the partial limit.
    """
    order = list(order) if order is not None else by_count_then_word()
    limit = bound if isinstance(k, str) else k
    if not by and limit is not None:
        df = df.orderBy(*order).limit(limit)  # no task ranks more than these
    rn = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    cap = F.col(k) if isinstance(k, str) else F.lit(k)
    keep = F.col("_rank") <= cap
    if bound is not None:
        keep = (F.col("_rank") <= F.lit(bound)) & keep
    out = df.withColumn("_rank", rn).where(keep)
    if rank_col:
        return out.withColumnRenamed("_rank", rank_col)
    return out.drop("_rank")


def top_k_global(df: DataFrame, k: int, order: Sequence[Column] | None = None) -> DataFrame:
    """The first ``k`` rows of the whole table: a per-task top-k then a merge of k-row lists."""
    order = list(order) if order is not None else by_count_then_word()
    return df.orderBy(*order).limit(k)


def global_rank(df: DataFrame, order: Sequence[Column] | None = None,
                rank_col: str = "rank") -> DataFrame:
    """A 1-based position over the whole table with no ties, computed without one big task.

    The rows are range-partitioned and sorted within partitions, then saved
    with ``checkpoint()`` so that the partition layout is fixed. The rank is
    the row's position in its partition plus the number of rows in earlier
    partitions; only one count per partition crosses to a single task.
    """
    order = list(order) if order is not None else by_count_then_word()
    spark = df.sparkSession
    checkpoint_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                 .withColumn("_part", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    starts = (sorted_df.groupBy("_part")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
              .withColumn("_offset", F.sum("_n").over(
                  Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
              .select("_part", "_first", F.coalesce("_offset", F.lit(0)).alias("_offset")))
    ranked = sorted_df.join(F.broadcast(starts), "_part")
    rank = (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int")
    return ranked.withColumn(rank_col, rank).drop("_part", "_mid", "_first", "_offset")
