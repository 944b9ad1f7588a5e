"""Hand-computed results of the counting jobs on small tables built by the tests."""

from __future__ import annotations

import pandas as pd

from handmade import feed_rows
from threadlens.operators.feed import in_window
from threadlens.plans import feed_reports, text_views
from threadlens.sources.tables import read_feed

# Comment bodies made up for the test, including tombstones and a NULL.
WORD_BODIES = ["The cat, the CAT!", "[deleted]", "[removed]", None, "Don't feed  the cat",
               "the and", "Dog’s dog"]
NOUN_BODIES = ["The government quickly raised taxes.", "Taxes, taxes and the 2024 budget",
               "Big crisis looming", "the and"]


def test_word_counts_drop_tombstones_and_stop_words(spark, tables):
    tables.feed(feed_rows(WORD_BODIES))
    rows = feed_reports.word_counts(spark, tables.root).collect()
    got = sorted((r.word, r["count"]) for r in rows)
    assert got == [("cat", 3), ("dog", 1), ("dog’s", 1), ("dont", 1), ("feed", 1)]


def test_rank_words_is_dense_and_tie_broken_by_word(spark, tables):
    tables.feed(feed_rows(WORD_BODIES))
    rows = feed_reports.rank_words(spark, tables.root).orderBy("rank").collect()
    assert [(r.word, r["count"], r["rank"]) for r in rows] == [
        ("cat", 3, 1), ("dog", 1, 2), ("dog’s", 1, 3), ("dont", 1, 4), ("feed", 1, 5)]


def test_top_nouns_with_a_one_word_lexicon(spark, tables):
    tables.feed(feed_rows(NOUN_BODIES))
    got = sorted((r.word, r["count"]) for r in
                 feed_reports.community_top_nouns(spark, tables.root).collect())
    assert got == [("budget", 1), ("crisis", 1), ("government", 1), ("taxes", 3)]


def test_extract_nouns_keeps_comments_without_nouns(spark, tables):
    tables.feed(feed_rows(NOUN_BODIES))
    got = {r.id: r.nouns for r in text_views.extract_nouns_per_comment(spark, tables.root).collect()}
    assert got == {"c0": ["government", "taxes"], "c1": ["taxes", "taxes", "budget"],
                   "c2": ["crisis"], "c3": []}


def test_latest_version_wins_and_edit_to_deleted_removes(spark, tables):
    rows = feed_rows(["cat one", "dog two"])
    edit = dict(rows[0], body="owl three", received_at=rows[0]["received_at"] + pd.Timedelta(hours=1))
    gone = dict(rows[1], body="[deleted]", received_at=rows[1]["received_at"] + pd.Timedelta(hours=2))
    tables.feed(rows + [rows[0], edit, gone])
    got = sorted(r.word for r in feed_reports.word_counts(spark, tables.root).collect())
    assert got == ["owl", "three"]


def test_lookback_bounds(spark, tables):
    # as_of 7200 with a 3600 s lookback keeps 3601 and 7200, drops 3600 and 7201.
    rows = feed_rows(["a", "b", "c", "d"])
    for r, t in zip(rows, [3600.0, 3601.0, 7200.0, 7201.0]):
        r["created_utc"] = t
    tables.feed(rows)
    kept = in_window(read_feed(spark, tables.root), "1970-01-01 02:00:00", 3600)
    assert sorted(r.created_utc for r in kept.collect()) == [3601.0, 7200.0]
