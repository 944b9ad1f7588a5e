"""Many collector runs at once: assign comments to run windows, cap, count and rank.

A run is one community's window ``(as_of - lookback, as_of]``, with an
optional cap on the newest comments and a number of words to keep. Serving
many runs in one job (a backfill, or all tracked communities for one hour)
is a range join of comments to runs. To keep it linear the join is bucketed
by hour: each run lists the hours its window touches, each comment carries
its own hour, and the equi-join on ``(community, hour)`` only meets runs whose
window can hold the comment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.text import lower_ascii, sanitize
from threadlens.functions.time import HOUR
from threadlens.operators.feed import drop_tombstones, newest_per_group
from threadlens.operators.ranking import top_k
from threadlens.operators.stopwords import StopList
from threadlens.operators.words import count_words, noun_occurrences, word_occurrences
from threadlens.sources.tables import bounded_broadcast

RUN_KEY = "_run"


def _run_hours(runs: DataFrame) -> DataFrame:
    """``runs`` once for each hour that the window touches, as ``_hour``."""
    first = F.floor((F.col("as_of_s") - F.col("lookback_seconds")) / HOUR).cast("long")
    return runs.withColumn("_hour", F.explode(F.sequence(first, F.floor(F.col("as_of_s") / HOUR).cast("long"))))


def needed_by_runs(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Deliveries in a community and hour that some run's window touches.

    All versions of a comment share both, so this may come before versions are reduced. The first
    and last window also bound the scan.
    """
    span = runs.agg(F.min(F.col("as_of_s") - F.col("lookback_seconds")).alias("start"),
                    F.max("as_of_s").alias("end")).first()
    hours = _run_hours(runs).select(F.col("community").alias("_of"), "_hour").distinct()
    created = F.col("created_utc")
    return feed.where((created > F.lit(span.start)) & (created <= F.lit(span.end))).join(
        bounded_broadcast(hours), (lower_ascii("community") == F.col("_of"))
        & (F.floor(created / HOUR).cast("long") == F.col("_hour")), "left_semi")


def assign_runs(comments: DataFrame, runs: DataFrame) -> DataFrame:
    """Pair each comment with every run whose window holds it.

    ``comments`` needs ``community`` (lower-case) and ``created_utc``;
    ``runs`` needs ``_run``, ``community`` (lower-case), ``as_of_s`` (Unix
    seconds) and ``lookback_seconds``, plus any run columns to carry along.
    """
    lo = F.col("as_of_s") - F.col("lookback_seconds")
    tagged = comments.withColumn("_hour", F.floor(F.col("created_utc") / HOUR).cast("long"))
    joined = tagged.join(bounded_broadcast(_run_hours(runs)), ["community", "_hour"])
    return joined.where((F.col("created_utc") > lo) & (F.col("created_utc") <= F.col("as_of_s"))) \
        .drop("_hour")


def run_comments(comments: DataFrame, runs: DataFrame, cap: bool = True, clean_text: bool = False) -> DataFrame:
    """The comments that each run counts, with the run's columns.

    ``comments`` are current versions: ``id``, ``community`` (lower-case),
    ``created_utc`` and ``body``. Runs need ``max_comments`` when ``cap`` is
    set. The cap counts tombstoned comments too, as the collector lands them;
    ``clean_text`` deletes line feeds and the zero-width-space entity as the
    collector does.
    """
    pairs = assign_runs(comments, runs)
    if cap:
        # The largest cap over all runs: a literal bound that lets Spark limit each run's rows
        # per task before the shuffle.
        largest = runs.agg(F.max("max_comments")).first()[0]
        pairs = newest_per_group(pairs, "max_comments", by=[RUN_KEY], bound=largest or 0)
    if clean_text:
        pairs = pairs.withColumn("body", sanitize("body"))
    return drop_tombstones(pairs)


def run_word_counts(alive: DataFrame, stop_words: StopList | Sequence[str], lexicon: DataFrame | None = None,
                    run_cols: Sequence[str] = ()) -> DataFrame:
    """Words (or nouns, with a ``lexicon``) of each run's comments with their counts."""
    keep = [RUN_KEY, *run_cols, "top_k"]
    if lexicon is None:
        occurrences = word_occurrences(alive, stop_words, "body", keep)
    else:
        occurrences = noun_occurrences(alive, stop_words, lexicon, "body", keep)
    return count_words(occurrences, keep)


def run_counts(comments: DataFrame, runs: DataFrame, stop_words: StopList | Sequence[str],
               lexicon: DataFrame | None = None, cap: bool = True,
               clean_text: bool = False, run_cols: Sequence[str] = ()) -> DataFrame:
    """Top words (or nouns, with a ``lexicon``) of every run: ``run_cols``, ``word``, ``count``, ``rank``.

    Runs need ``top_k``; see ``run_comments`` for the rest.
    """
    counts = run_word_counts(run_comments(comments, runs, cap, clean_text), stop_words, lexicon, run_cols)
    longest = runs.agg(F.max("top_k")).first()[0]
    return (top_k(counts, "top_k", [RUN_KEY], bound=longest or 0)
            .select(*run_cols, "word", "count", "rank"))
