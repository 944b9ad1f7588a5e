"""Reports on ties, phrases, series and gaps of nouns against plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

import brute
from handmade import feed_rows
from test_against_brute_force import Data, hour
from threadlens.plans import noun_reports


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, Data(folder)


def check_scored(found, expected, columns):
    """Equal rows but for the last bits of the score, which may swap ties: compared without rank."""
    found = {tuple(r[c] for c in columns): (r["rank"], r["score"]) for r in found}
    assert found.keys() == expected.keys()
    for key, (rank, score) in expected.items():
        assert found[key] == (rank, pytest.approx(score, abs=1e-8)), key


def test_related_nouns(spark, case):
    folder, d = case
    comments = [Counter(d.nouns(r["body"])) for r in d.current]
    total, holding = Counter(), Counter()
    for own in comments:
        total.update(own)
        holding.update(own.keys())
    expected = {}
    for top, _, _ in brute.top(total, 100):
        both = Counter(w for own in comments if top in own for w in own if w != top)
        scored = sorted((-round(b * math.log(b * len(comments) / (holding[top] * holding[w])), 9), w.encode(), b)
                        for w, b in both.items() if b * len(comments) > holding[top] * holding[w])
        expected.update({(top, w.decode(), b): (rank, -score)
                         for rank, (score, w, b) in enumerate(scored[:10], 1)})
    check_scored(noun_reports.related_nouns(spark, folder).collect(), expected, ["word", "related", "comments"])


def test_distinctive_nouns(spark, case):
    folder, d = case
    counts = defaultdict(Counter)
    for r in d.current:
        counts[d.community(r)].update(d.nouns(r["body"]))
    feed = sum(counts.values(), Counter())
    expected = {}
    for community, own in counts.items():
        n, total = sum(own.values()), sum(feed.values())
        scored = sorted((-round(a * math.log((a / n) / (feed[w] / total)), 9), w.encode(), a)
                        for w, a in own.items() if a * total > feed[w] * n)
        expected.update({(community, w.decode(), a): (rank, -score)
                         for rank, (score, w, a) in enumerate(scored[:20], 1)})
    check_scored(noun_reports.distinctive_nouns(spark, folder).collect(), expected, ["community", "word", "count"])


def phrases(d: Data, body: str) -> list[str]:
    found = []
    for piece in re.split(r"[\n.,;:!?]", body.lower()):
        adjectives, nouns = [], []
        for word in [*brute.treebank(piece), None]:
            tag = None if word is None or word in d.extended else brute.tag(word, d.lexicon)
            if tag in brute.NOUNS:
                nouns.append(word)
                continue
            if nouns:
                found.append(adjectives + nouns)
                adjectives, nouns = [], []
            adjectives = adjectives + [word] if tag == "JJ" else []
    return [" ".join(words) for words in found if len(words) > 1]


def test_top_noun_phrases(spark, case):
    folder, d = case
    counts = defaultdict(Counter)
    for r in d.current:
        counts[d.community(r)].update(phrases(d, r["body"]))
    found = noun_reports.top_noun_phrases(spark, folder).collect()
    assert sorted((r.community, r.phrase, r["count"], r["rank"]) for r in found) == sorted(
        (community, *row) for community, own in counts.items() for row in brute.top(own, 100))


def test_phrases_of_a_very_long_comment(spark, tables):
    tables.feed(feed_rows(["big dog " * 6000, "big the big old dog. house cat", "big\nhouse", "[removed]", None]))
    found = {r.phrase: r["count"] for r in noun_reports.top_noun_phrases(spark, tables.root).collect()}
    assert found == {"big dog": 6000, "big old dog": 1, "house cat": 1}


def test_noun_chart_series(spark, case):
    folder, d = case
    kept = [r for r in d.current if d.community(r) == "globalaffairs"]
    counts = defaultdict(Counter)
    for r in kept:
        counts[hour(r["created_utc"])].update(d.nouns(r["body"]))
    hours = [hour(r["created_utc"]) for r in kept]
    expected = {}
    for word, _, _ in brute.top(sum(counts.values(), Counter()), 10):
        for at in range(min(hours), max(hours) + 1, 3600):
            expected[word, at] = (counts[at][word], sum(counts[at - 3600 * i][word] for i in range(24)))
    found = noun_reports.noun_chart_series(spark, folder).selectExpr("word", "unix_seconds(hour_start)", "count", "last_day")
    rows = found.collect()
    assert len(rows) == len(expected) and {tuple(r[:2]): tuple(r[2:]) for r in rows} == expected
