"""Stop lists, applied inline when small and as a join when large.

A stop list of at most ``MAX_INLINE_STOP_WORDS`` words is brought to the
driver once (a bounded transfer) and inlined into the filters as a hash set,
which is code-generated and needs no shuffle. A larger list stays a table:
token rows are filtered with an anti-join, and token arrays are exploded,
filtered and regrouped by their row key.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.text import remove_words
from threadlens.session import checkpoint_root
from threadlens.sources.tables import bounded_broadcast, read_table

MAX_INLINE_STOP_WORDS = 100_000


class StopList:
    """Either a sorted list of words (``words``) or a one-column table of words (``table``)."""

    def __init__(self, words: Iterable[str] | None = None, table: DataFrame | None = None):
        self.words = sorted(set(words)) if words is not None else None
        self.table = table

    @classmethod
    def of(cls, value: StopList | Iterable[str]) -> StopList:
        return value if isinstance(value, StopList) else cls(words=value)

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str, list_name: str = "extended",
             max_inline: int | None = None) -> StopList:
        """One list of the ``stop_words`` table, inlined if it has at most ``max_inline`` words."""
        max_inline = MAX_INLINE_STOP_WORDS if max_inline is None else max_inline
        table = (read_table(spark, tables_dir, "stop_words")
                 .where(F.col("list_name") == list_name)
                 .select(F.col("word").alias("_stop")).where(F.col("_stop").isNotNull()).distinct())
        rows = table.limit(max_inline + 1).collect()
        if len(rows) <= max_inline:
            return cls(words=[r._stop for r in rows])
        return cls(table=table)

    @property
    def inline(self) -> bool:
        return self.words is not None

    def drop_rows(self, df: DataFrame, col: str = "word", lower: bool = False) -> DataFrame:
        """Rows whose ``col`` (lower-cased when ``lower``) is not a stop word."""
        value = F.lower(F.col(col)) if lower else F.col(col)
        if self.inline:
            return df.where(~value.isin(self.words)) if self.words else df
        return (df.withColumn("_key", value)
                .join(bounded_broadcast(self.table), F.col("_key") == F.col("_stop"), "left_anti")
                .drop("_key"))

    def drop_from_array(self, df: DataFrame, tokens: Column, out: str,
                        keys: Sequence[str] | None = None) -> DataFrame:
        """Add ``out``: ``tokens`` without stop words (compared lower-cased), order and repeats kept.

        For a table-backed list the tokens are exploded with their positions,
        anti-joined and regrouped per row. ``keys`` must identify a row; without
        them a row number is added and fixed with ``checkpoint()`` first.
        """
        if self.inline:
            return df.withColumn(out, remove_words(tokens, self.words))
        if not keys:
            checkpoint_root(df.sparkSession)
            df = df.withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
            keys = ["_row"]
        exploded = df.select(*keys, F.posexplode_outer(tokens).alias("_pos", "_tok"))
        kept = (exploded.withColumn("_key", F.lower("_tok"))
                .join(bounded_broadcast(self.table), F.col("_key") == F.col("_stop"), "left_anti"))
        ordered = F.sort_array(F.collect_list(F.when(F.col("_tok").isNotNull(),
                                                     F.struct("_pos", "_tok"))))
        regrouped = kept.groupBy(*keys).agg(ordered.alias("_regrouped"))
        out_df = df.join(regrouped, list(keys), "left").withColumn(
            out, F.coalesce(F.transform("_regrouped", lambda s: s["_tok"]),
                            F.array().cast("array<string>")))
        return out_df.drop("_regrouped", *(["_row"] if keys == ["_row"] else []))
