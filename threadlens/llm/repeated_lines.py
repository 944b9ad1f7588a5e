"""Line dedup: drop lines that several documents share, except in the first document holding one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.words import WHITE_SPACE

MIN_LENGTH = 10
MIN_DOCUMENTS = 2

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The form in which lines are compared: no white space at the ends, A-Z in lower case."""
    line = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.octet_length(line) == F.char_length(line)
    return F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, _UPPER, _UPPER.lower()))


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                        min_length: int = MIN_LENGTH, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Remove every line whose key at least ``min_documents`` documents hold.

    The document with the smallest id keeps its lines. Keys shorter than ``min_length`` code
    points never count. Returns the rows of ``docs`` with the new text and two more columns:
    ``n_lines`` before dropping, and ``n_dropped``. A NULL or empty text is one empty line and
    becomes an empty text. Rows with equal ids count as one document; a document whose id is NULL
    keeps all its lines and counts for nobody else's.

    Lines are counted by a 128-bit hash, reduced before the shuffle, so a line found everywhere
    costs one row a task. Only line numbers travel back to the documents.
    """
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n")

    def fingerprint(line: Column) -> Column:
        key = line_key(line)
        return F.when(F.char_length(key) >= min_length, F.struct(
            F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")))

    keyed = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.posexplode(F.transform(lines, fingerprint)).alias("_line", "_key")
    ).where("_key is not null")
    lines_of_document = keyed.select("_id", "_line", F.col("_key.a").alias("_a"), F.col("_key.b").alias("_b"))

    if min_documents <= 2:
        repeated = lines_of_document.groupBy("_a", "_b").agg(
            F.min("_id").alias("_first"), F.max("_id").alias("_last")).where("_first < _last")
    else:
        repeated = lines_of_document.select("_a", "_b", "_id").distinct().groupBy("_a", "_b").agg(
            F.min("_id").alias("_first"), F.count("*").alias("_documents")
        ).where(F.col("_documents") >= min_documents)
    dropped = lines_of_document.join(repeated.select("_a", "_b", "_first"), ["_a", "_b"]).where(
        "_id > _first").groupBy("_id").agg(F.collect_set("_line").alias("_dropped"))

    places = F.sequence(F.lit(0), F.size("_lines") - 1)
    kept = F.array_except(places, F.col("_dropped"))
    new_text = F.when(F.col("_dropped").isNull(), F.coalesce(F.col(text_col), F.lit(""))).otherwise(
        F.array_join(F.transform(kept, lambda place: F.get("_lines", place)), "\n"))
    others = [name for name in docs.columns if name not in (text_col, "n_lines", "n_dropped")]
    return (docs.join(dropped, F.col(id_col) == F.col("_id"), "left")
            .withColumn("_lines", lines)
            .select(*others, new_text.alias(text_col), F.size("_lines").cast("long").alias("n_lines"),
                    F.when(F.col("_dropped").isNull(), 0).otherwise(F.size("_dropped"))
                    .cast("long").alias("n_dropped"))
            .select(*[name for name in docs.columns if name not in ("n_lines", "n_dropped")],
                    "n_lines", "n_dropped"))


def repeated_line_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What dropping repeated lines leaves of each document of the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))
