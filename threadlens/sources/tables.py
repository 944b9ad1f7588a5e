"""Reading the input tables of a data folder.

Every job reads ``<folder>/<table>.parquet``. Small reference tables (stop
lists, the tagging lexicon, tracked communities) are loaded through the
helpers here, which check their size before anything is broadcast or brought
to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens import schemas

# Largest lexicon that is broadcast to every task; a larger one is shuffle-joined.
MAX_BROADCAST_LEXICON = 2_000_000


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comment feed with its declared schema; nothing is inferred."""
    return spark.read.schema(schemas.FEED).parquet(table_path(tables_dir, "comment_feed"))


def read_feed_json(spark: SparkSession, path: str) -> DataFrame:
    """Comment dumps as JSON lines, one record per line, with the declared schema."""
    return spark.read.schema(schemas.FEED).json(path)


def stop_word_list(spark: SparkSession, tables_dir: str, list_name: str = "extended"):
    """One stop list of the ``stop_words`` table (see ``operators.stopwords.StopList``).

    Small lists come back inlined as a hash set; a list too large to inline
    stays a table and is applied with joins.
    """
    from threadlens.operators.stopwords import StopList
    return StopList.load(spark, tables_dir, list_name)


def read_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lexicon").select("word", "tag")


def read_tracked(spark: SparkSession, tables_dir: str, active_only: bool = True) -> DataFrame:
    df = read_table(spark, tables_dir, "tracked_communities")
    return df.where(F.col("active")) if active_only else df


# Largest small-side table (tracked communities, per-run parameters) that is broadcast.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    A larger table is returned unmarked and joined with a shuffle instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
