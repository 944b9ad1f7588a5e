"""Approximate frequency estimates in bounded memory.

``heavy_hitters`` combines two mergeable summaries:

* a count-min sketch (Cormode and Muthukrishnan, 2005): ``depth`` rows of
  ``width`` counters, one hash function per row. An estimate is the smallest
  of a word's ``depth`` counters, so it never undercounts, and with
  ``width = ceil(e / eps)`` and ``depth = ceil(ln(1 / delta))`` it overcounts
  by at most ``eps * N`` with probability ``1 - delta``. The counters are a
  plain ``groupBy(row, bucket).count()``: each task pre-aggregates into at
  most ``depth * width`` rows before the shuffle.
* a frequent-items pass (Karp, Shenker and Papadimitriou, 2003, as
  ``DataFrame.stat.freqItems``) that keeps at most ``1 / support`` candidate
  words and never misses a word above ``support * N``.

Candidates are then ranked by their sketch estimates.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sketch_shape(eps: float, delta: float) -> tuple[int, int]:
    """(depth, width) of a count-min sketch with error ``eps * N`` at confidence ``1 - delta``."""
    return math.ceil(math.log(1.0 / delta)), math.ceil(math.e / eps)


def _buckets(df: DataFrame, item: str, depth: int, width: int) -> DataFrame:
    row = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("_row")
    return (df.select(item, row)
            .withColumn("_bucket", F.pmod(F.xxhash64(F.col("_row"), F.col(item)), F.lit(width))))


def count_min_counters(df: DataFrame, item: str, depth: int, width: int) -> DataFrame:
    """The sketch as a table ``(_row, _bucket, _count)`` of at most ``depth * width`` rows."""
    return (_buckets(df, item, depth, width).groupBy("_row", "_bucket")
            .agg(F.count(F.lit(1)).alias("_count")))


def estimate(candidates: DataFrame, counters: DataFrame, item: str, depth: int,
             width: int) -> DataFrame:
    """Count-min estimates ``(item, estimate)`` for the candidate items."""
    keyed = _buckets(candidates.select(item).distinct(), item, depth, width)
    joined = keyed.join(F.broadcast(counters), ["_row", "_bucket"])
    return joined.groupBy(item).agg(F.min("_count").alias("estimate"))


def heavy_hitters(df: DataFrame, item: str = "word", k: int = 100, eps: float = 0.001,
                  delta: float = 0.01, support: float = 0.002) -> DataFrame:
    """Up to ``k`` items with count-min estimates, largest first (ties by item).

    Every estimate ``e`` satisfies ``c <= e <= c + eps * N`` with probability
    ``1 - delta``; every item more frequent than ``support * N`` is a
    candidate. Memory is bounded by the sketch (``depth * width`` counters)
    and the ``1 / support`` candidates, whatever the number of distinct items.
    """
    depth, width = sketch_shape(eps, delta)
    counters = count_min_counters(df, item, depth, width)
    frequent = df.stat.freqItems([item], support)
    candidates = frequent.select(F.explode(f"{item}_freqItems").alias(item))
    estimates = estimate(candidates, counters, item, depth, width)
    return (estimates.orderBy(F.col("estimate").desc(), F.col(item).asc()).limit(k)
            .select(item, F.col("estimate").cast("long").alias("estimate")))
