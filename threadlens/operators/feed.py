"""Steps on raw feed records: versions, communities, time windows and caps."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.text import TOMBSTONES, is_tombstone, lower_ascii
from threadlens.functions.time import unix


def latest_versions(df: DataFrame, key: str = "id", version: str = "received_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Re-deliveries (identical rows) and edits (later ``received_at``) collapse
    to the current version. ``max_by`` is an aggregate, so each map task first
    reduces its own copies of an id before the shuffle; a single id delivered
    a huge number of times never lands whole in one task.
    """
    cols = df.columns
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(version))
    return df.groupBy(key).agg(latest.alias("_row")).select("_row.*")


def distinct_deliveries(df: DataFrame) -> DataFrame:
    """One row per (id, received_at); such rows are identical copies."""
    return df.dropDuplicates(["id", "received_at"])


def drop_tombstones(df: DataFrame, text: str = "body",
                    markers: Iterable[str] = TOMBSTONES) -> DataFrame:
    """Drop NULL text and text equal to a tombstone marker (exact, case-sensitive).

    With ``markers=()`` only NULLs are dropped.
    """
    return df.where(F.col(text).isNotNull() & ~is_tombstone(text, markers))


def normalize_community(df: DataFrame, col: str = "community") -> DataFrame:
    """Community names match ignoring ASCII case; store them lower-case."""
    return df.withColumn(col, lower_ascii(col))


def in_community(df: DataFrame, name: str, col: str = "community") -> DataFrame:
    """Keep the rows of one community, ignoring ASCII case."""
    return df.where(lower_ascii(col) == lower_ascii(F.lit(name)))


def in_window(df: DataFrame, as_of: str | dt.datetime, lookback_seconds: float,
              col: str = "created_utc") -> DataFrame:
    """Keep ``as_of - lookback < created <= as_of`` in Unix seconds.

    Both bounds are literals on the stored column, so the predicate reaches
    the Parquet reader and skips row groups outside the window.
    """
    end = unix(as_of)
    return df.where((F.col(col) > F.lit(end - lookback_seconds)) & (F.col(col) <= F.lit(end)))


def newest_per_group(df: DataFrame, n: int | str, by: Sequence[str] = ("community",),
                     time_col: str = "created_utc", tie_col: str = "id",
                     rank_col: str | None = None, bound: int | None = None) -> DataFrame:
    """Keep the ``n`` newest rows of each group (ties: larger ``tie_col`` first).

    ``n`` may be a number or the name of a per-row column holding the cap.
    With a literal cap (or a literal ``bound`` on a column cap) Spark adds a
    partial per-group limit before the shuffle, so a hot group sends at most
    that many rows per task.
    """
    order = Window.partitionBy(*by).orderBy(F.col(time_col).desc(), F.col(tie_col).desc())
    rn = F.row_number().over(order)
    cap = F.col(n) if isinstance(n, str) else F.lit(n)
    keep = F.col("_rn") <= cap
    if bound is not None:
        keep = (F.col("_rn") <= F.lit(bound)) & keep
    out = df.withColumn("_rn", rn).where(keep)
    if rank_col:
        return out.withColumnRenamed("_rn", rank_col)
    return out.drop("_rn")
