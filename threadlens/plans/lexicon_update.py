"""Extending the lexicon, with a look at what that changes before jobs use it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.tagging import is_noun
from threadlens.functions.text import noun_job_tokens
from threadlens.operators.ranking import top_k
from threadlens.operators.words import count_words, tag_words
from threadlens.plans.common import STOP_LIST, current_comments
from threadlens.plans.corpus import lexicon_from_tagged_corpus
from threadlens.session import work_dir
from threadlens.sources import publish
from threadlens.sources.tables import read_lexicon, stop_word_list


def extend_lexicon(lexicon: DataFrame, learned: DataFrame) -> DataFrame:
    """``lexicon`` with the words of ``learned`` that it lacks; tags that it has stay."""
    return lexicon.select("word", "tag").unionByName(
        learned.select("word", "tag").join(lexicon, "word", "left_anti"))


def update_lexicon_and_recount(spark: SparkSession, tables_dir: str, path: str | None = None,
                               k: int = 100) -> DataFrame:
    """Write a lexicon extended by the tagged corpus to ``path``, and compare each community's top nouns.

    The lexicon in use stays as it is. A row stands for a word in the community's ``k`` top nouns
    by the old or the new lexicon. Words are counted once and then tagged by both.
    """
    path = path or work_dir(spark, "lexicon")
    old = read_lexicon(spark, tables_dir)
    publish.write_parquet(extend_lexicon(old, lexicon_from_tagged_corpus(spark, tables_dir)), path)
    new = publish.read_back(spark, path, "word string, tag string")

    words = current_comments(spark, tables_dir, ["community", "body"]).select(
        "community", F.explode(noun_job_tokens("body")).alias("word"))
    counts = count_words(stop_word_list(spark, tables_dir, STOP_LIST).drop_rows(words), ["community"])
    tagged = tag_words(tag_words(counts, old, tag="old_tag"), new, tag="new_tag")
    as_noun = lambda tag: F.when(is_noun(tag), F.col("count")).otherwise(0).alias(tag.replace("tag", "count"))
    nouns = tagged.select("community", "word", as_noun("old_tag"), as_noun("new_tag"))

    lists = [top_k(nouns.where(F.col(f"{side}_count") > 0), k, ["community"],
                   [F.col(f"{side}_count").desc(), F.col("word")], f"{side}_rank") for side in ("old", "new")]
    # A word in both lists has one row in each.
    return lists[0].unionByName(lists[1], allowMissingColumns=True).groupBy("community", "word").agg(
        *(F.max(name).alias(name) for name in ("old_rank", "new_rank", "old_count", "new_count")))
