"""Per-comment views of the text-processing steps.

Each function shows one step of the counting jobs on every delivered comment
(one row per distinct ``(id, received_at)`` with a non-NULL body), so that the
steps can be inspected and checked one at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions import text as tx
from threadlens.functions.tagging import is_noun
from threadlens.operators.feed import distinct_deliveries, drop_tombstones
from threadlens.operators.words import tag_words, tagged_tokens
from threadlens.plans.common import STOP_LIST
from threadlens.sources.tables import read_feed, read_lexicon, stop_word_list

KEYS = ["id", "received_at"]


def delivered_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = read_feed(spark, tables_dir).select("id", "received_at", "body")
    return distinct_deliveries(feed).where(F.col("body").isNotNull())


def lowercase_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivered_bodies(spark, tables_dir).select(*KEYS, tx.lower_text("body").alias("lower"))


def strip_punctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = tx.strip_punctuation(tx.lower_text("body"))
    return delivered_bodies(spark, tables_dir).select(*KEYS, clean.alias("clean"))


def strip_punctuation_curly(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = tx.strip_punctuation(tx.lower_text("body"), tx.CURLY_APOSTROPHE)
    return delivered_bodies(spark, tables_dir).select(*KEYS, clean.alias("clean"))


def whitespace_tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivered_bodies(spark, tables_dir).select(
        *KEYS, tx.whitespace_tokens("body").alias("tokens"))


def word_tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivered_bodies(spark, tables_dir).select(
        *KEYS, tx.noun_job_tokens("body").alias("tokens"))


def _without_stop_words(spark: SparkSession, tables_dir: str, tokens, list_name: str):
    stops = stop_word_list(spark, tables_dir, list_name)
    bodies = delivered_bodies(spark, tables_dir)
    return stops.drop_from_array(bodies, tokens, "tokens", KEYS).select(*KEYS, "tokens")


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _without_stop_words(spark, tables_dir, tx.whitespace_tokens("body"), STOP_LIST)


def remove_stop_words_custom(spark: SparkSession, tables_dir: str,
                             list_name: str = "basic") -> DataFrame:
    return _without_stop_words(spark, tables_dir, tx.noun_job_tokens("body"), list_name)


def join_split_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the non-stop words into one comma-joined string and unpack it again."""
    words = _without_stop_words(spark, tables_dir, tx.whitespace_tokens("body"), STOP_LIST)
    packed = tx.join_tokens("tokens")
    return words.select(*KEYS, packed.alias("packed"), tx.split_tokens(packed).alias("unpacked"))


def pos_tag_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    stops = stop_word_list(spark, tables_dir, STOP_LIST)
    tagged = tagged_tokens(delivered_bodies(spark, tables_dir), stops,
                           read_lexicon(spark, tables_dir), "body", KEYS, keys=KEYS)
    return tagged.select(*KEYS, F.col("pos").cast("int").alias("pos"), "word", "tag")


def noun_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pos_tag_tokens(spark, tables_dir).where(is_noun("tag"))


def extract_nouns_per_comment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each comment's nouns in token order with repeats; ``[]`` when it has none.

    Tokens are tagged as rows (so the lexicon can be a broadcast join) and
    regrouped by comment; ``posexplode_outer`` keeps comments with no tokens.
    """
    kept = _without_stop_words(spark, tables_dir, tx.noun_job_tokens("body"), STOP_LIST)
    tokens = kept.select(*KEYS, F.posexplode_outer("tokens").alias("pos", "word"))
    tagged = tag_words(tokens, read_lexicon(spark, tables_dir))
    noun = F.when(F.col("word").isNotNull() & is_noun("tag"), F.struct("pos", "word"))
    grouped = tagged.groupBy(*KEYS).agg(F.sort_array(F.collect_list(noun)).alias("_nouns"))
    return grouped.select(*KEYS, F.transform("_nouns", lambda s: s["word"]).alias("nouns"))


def sanitize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row's body cleaned as the collector does."""
    return read_feed(spark, tables_dir).select("id", tx.sanitize("body").alias("clean"))


def tombstone_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows whose body is present and not a tombstone; repeats stay."""
    feed = read_feed(spark, tables_dir).select("id", "received_at", "body")
    return drop_tombstones(feed)
