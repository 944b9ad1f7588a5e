"""Inputs shared by the feed reports: current comments and their words or nouns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.time import hour_start, utc_day
from threadlens.operators.feed import drop_tombstones, latest_versions, normalize_community
from threadlens.operators.runs import needed_by_runs
from threadlens.operators.words import noun_occurrences, word_occurrences
from threadlens.sources.tables import read_feed, read_lexicon, stop_word_list

HOT_COMMUNITY = "globalaffairs"
STOP_LIST = "extended"


def current_comments(spark: SparkSession, tables_dir: str, columns: Sequence[str],
                     drop_dead: bool = True, where: Column | None = None,
                     runs: DataFrame | None = None) -> DataFrame:
    """The current version of each comment, with only ``columns`` read from the feed.

    Tombstones and NULL bodies are dropped unless ``drop_dead`` is False, and
    community names are lower-cased.

    ``where`` filters raw deliveries before the versions are reduced, so that
    it reaches the Parquet scan and the shuffle only carries what a run
    needs. It may only test fields every version of a comment shares: its
    creation time, community and thread (edits change body and score).
    ``runs`` likewise keeps only what some run's window can hold.
    """
    cols = list(dict.fromkeys(["id", "received_at", *columns, *(["body"] if drop_dead else [])]))
    feed = read_feed(spark, tables_dir)
    if where is not None:
        feed = feed.where(where)
    if runs is not None:
        feed = needed_by_runs(feed, runs)
    df = latest_versions(feed.select(*cols))
    if drop_dead:
        df = drop_tombstones(df)
    if "community" in cols:
        df = normalize_community(df)
    return df


def with_hour(df: DataFrame, col: str = "created_utc") -> DataFrame:
    return df.withColumn("hour_start", hour_start(col))


def with_day(df: DataFrame, col: str = "created_utc") -> DataFrame:
    return df.withColumn("day", utc_day(col))


def _comments_for(spark: SparkSession, tables_dir: str, keep: Sequence[str]) -> DataFrame:
    """Current comments with only the feed columns that ``keep`` needs."""
    timed = bool({"hour_start", "day"} & set(keep))
    columns = [c for c in keep if c not in ("hour_start", "day")]
    columns += ["created_utc"] if timed else []
    comments = current_comments(spark, tables_dir, [*columns, "body"])
    if "hour_start" in keep:
        comments = with_hour(comments)
    if "day" in keep:
        comments = with_day(comments)
    return comments


def comment_words(spark: SparkSession, tables_dir: str, keep: Sequence[str],
                  comments: DataFrame | None = None) -> DataFrame:
    """Word occurrences of current comments, with the ``keep`` columns."""
    stops = stop_word_list(spark, tables_dir, STOP_LIST)
    if comments is None:
        comments = _comments_for(spark, tables_dir, keep)
    return word_occurrences(comments, stops, "body", keep)


def comment_nouns(spark: SparkSession, tables_dir: str, keep: Sequence[str],
                  comments: DataFrame | None = None) -> DataFrame:
    """Noun occurrences of current comments, with the ``keep`` columns."""
    stops = stop_word_list(spark, tables_dir, STOP_LIST)
    lexicon = read_lexicon(spark, tables_dir)
    if comments is None:
        comments = _comments_for(spark, tables_dir, keep)
    return noun_occurrences(comments, stops, lexicon, "body", keep)


def score_band(score: str = "score"):
    s = F.col(score)
    return (F.when(s < 0, "negative").when(s < 10, "low")
            .when(s < 100, "mid").otherwise("high"))
