"""Names of people, places and organizations, told from other words by their capitals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators.ranking import top_k
from threadlens.plans.common import STOP_LIST, current_comments
from threadlens.sources.tables import stop_word_list

WORD = r"[\p{L}\p{M}\p{Nd}]+"
SENTENCE_ENDS = r"[\n.?!]"


def top_names(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` names that each community uses most.

    A word is a name if most of its occurrences inside sentences start upper-case. The first word of
    a sentence tells nothing, nor does a comment without lower-case letters. A name is written as it
    mostly is, and all its occurrences count.
    """
    sentences = current_comments(spark, tables_dir, ["community", "body"]).select(
        "community", F.col("body").rlike(r"\p{Ll}").alias("mixed"),
        F.explode(F.split("body", SENTENCE_ENDS)).alias("sentence"))
    words = sentences.select("community", "mixed", F.posexplode(
        F.regexp_extract_all("sentence", F.lit(WORD), 0)).alias("pos", "spelling"))
    spellings = words.groupBy("community", "spelling").agg(
        F.count("*").alias("count"), F.count_if(F.col("mixed") & (F.col("pos") > 0)).alias("inside")).withColumn(
        "word", F.lower("spelling"))

    in_feed = spellings.groupBy("word", "spelling").agg(F.sum("inside").alias("inside")).where("inside > 0")
    upper = F.col("spelling").rlike(r"^\p{Lu}")
    names = in_feed.groupBy("word").agg(
        F.sum("inside").alias("inside"), F.sum(F.when(upper, F.col("inside"))).alias("upper"),
        F.min(F.when(upper, F.struct(-F.col("inside"), "spelling")))["spelling"].alias("name")).where(
        "2 * upper > inside")
    names = stop_word_list(spark, tables_dir, STOP_LIST).drop_rows(names).select("word", "name")

    counts = spellings.groupBy("community", "word").agg(F.sum("count").alias("count"))
    return top_k(counts.join(names, "word"), k, ["community"], [F.col("count").desc(), F.col("name")]).select(
        "community", "name", "count", "rank")
