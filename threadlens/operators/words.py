"""From comment text to word occurrences, tags and nouns.

Two tokenizations exist, as in the two counting jobs:

* *words*: lower-case, delete ASCII punctuation, split at ASCII white space;
* *noun-job tokens*: lower-case, delete ASCII punctuation and ’, split
  Treebank-style (Unicode white space, quote marks, fused forms).

Counting paths explode first and filter stop words per row (a code-generated
hash set for a small list, an anti-join for a large one); paths that need
positions among the kept words filter the array first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.tagging import is_noun, suffix_tag
from threadlens.functions.text import ascii_words, noun_job_tokens
from threadlens.operators.stopwords import StopList
from threadlens.sources.tables import MAX_BROADCAST_LEXICON, bounded_broadcast


def word_occurrences(df: DataFrame, stop_words: StopList | Sequence[str], text: str = "body",
                     keep: Sequence[str] = ()) -> DataFrame:
    """One row per kept word occurrence: ``keep`` columns and ``word``.

    Repeats within a comment all count. Empty pieces never appear.
    """
    exploded = df.select(*keep, F.explode(ascii_words(text)).alias("word"))
    return StopList.of(stop_words).drop_rows(exploded, "word")


def positioned_words(df: DataFrame, stop_words: StopList | Sequence[str], text: str = "body",
                     keep: Sequence[str] = (), keys: Sequence[str] | None = None) -> DataFrame:
    """Word occurrences with ``pos``, the 0-based position among the kept words.

    ``keys`` (a subset of ``keep`` that identifies a comment) lets a large
    stop list regroup the words of each comment.
    """
    words = StopList.of(stop_words).drop_from_array(
        df.select(*keep, ascii_words(text).alias("_words")), F.col("_words"), "_kept", keys)
    return words.select(*keep, F.posexplode("_kept").alias("pos", "word"))


def tag_words(df: DataFrame, lexicon: DataFrame, word: str = "word",
              tag: str = "tag") -> DataFrame:
    """Tag each row's word: the lexicon's tag, else the suffix rules.

    The lexicon must hold one row per word, or the join would repeat rows.
    It is broadcast when its checked size allows and shuffle-joined
    otherwise.
    """
    lex = bounded_broadcast(
        lexicon.select(F.col("word").alias("_lex_word"), F.col("tag").alias("_lex_tag")),
        MAX_BROADCAST_LEXICON)
    joined = df.join(lex, F.col(word) == F.col("_lex_word"), "left")
    return (joined.withColumn(tag, F.coalesce(F.col("_lex_tag"), suffix_tag(F.col(word))))
            .drop("_lex_word", "_lex_tag"))


def tagged_tokens(df: DataFrame, stop_words: StopList | Sequence[str], lexicon: DataFrame,
                  text: str = "body", keep: Sequence[str] = (),
                  keys: Sequence[str] | None = None) -> DataFrame:
    """One row per remaining noun-job token: ``keep``, ``pos``, ``word``, ``tag``."""
    kept = StopList.of(stop_words).drop_from_array(
        df.select(*keep, noun_job_tokens(text).alias("_tokens")), F.col("_tokens"), "_kept", keys)
    tokens = kept.select(*keep, F.posexplode("_kept").alias("pos", "word"))
    return tag_words(tokens, lexicon)


def noun_occurrences(df: DataFrame, stop_words: StopList | Sequence[str], lexicon: DataFrame,
                     text: str = "body", keep: Sequence[str] = ()) -> DataFrame:
    """One row per noun occurrence: ``keep`` and ``word`` (repeats count)."""
    tokens = df.select(*keep, F.explode(noun_job_tokens(text)).alias("word"))
    tokens = StopList.of(stop_words).drop_rows(tokens, "word")
    tagged = tag_words(tokens, lexicon)
    return tagged.where(is_noun("tag")).drop("tag")


def count_words(df: DataFrame, by: Sequence[str] = (), word: str = "word") -> DataFrame:
    """Occurrences per word (and group): a partial count per task, then a final merge.

    The partial count also absorbs very common words before the shuffle.
    """
    return df.groupBy(*by, word).agg(F.count(F.lit(1)).alias("count"))
