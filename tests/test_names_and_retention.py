"""Names, example comments, lexicon updates, erasure and roll-up, against plain Python."""

from __future__ import annotations

import datetime as dt
import glob
import os
import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest

import brute
from handmade import feed_rows, ts
from test_against_brute_force import Data, hour
from threadlens.plans import names, noun_reports, retention
from threadlens.sources import publish


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, Data(folder)


def spoken(body: str) -> list[tuple[str, bool]]:
    """Words of a text, each with whether it stands inside a sentence."""
    found, word, inside = [], "", False
    for c in body + " ":
        if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd":
            word += c
            continue
        if word:
            found.append((word, inside))
            word, inside = "", True
        if c in "\n.?!":
            inside = False
    return found


def expected_names(d: Data) -> list[tuple]:
    spellings, counts = defaultdict(Counter), defaultdict(Counter)
    for r in d.current:
        mixed = any(unicodedata.category(c) == "Ll" for c in r["body"])
        for word, inside in spoken(r["body"]):
            counts[d.community(r)][word.lower()] += 1
            if inside and mixed:
                spellings[word.lower()][word] += 1
    called = {}
    for word, own in spellings.items():
        upper = {s: n for s, n in own.items() if unicodedata.category(s[0]) == "Lu"}
        if 2 * sum(upper.values()) > sum(own.values()) and word not in d.extended:
            called[word] = min(upper, key=lambda s: (-upper[s], s.encode()))
    return sorted((community, *row) for community, own in counts.items()
                  for row in brute.top(Counter({called[w]: n for w, n in own.items() if w in called}), 100))


def test_top_names(spark, case):
    folder, d = case
    assert sorted(map(tuple, names.top_names(spark, folder).collect())) == expected_names(d)


def test_names_inside_sentences_only(spark, tables):
    tables.feed(feed_rows(["House of Anna. House", "the house of ANNA", "WE SHOUT AT BOB", "see Anna\nBob", "", None,
                           "in Rome and Rome, rome too", "[removed]"]))
    found = {(r.name, r["count"], r["rank"]) for r in names.top_names(spark, tables.root).collect()}
    assert found == {("Anna", 3, 1), ("Rome", 3, 2)}


def test_noun_example_comments(spark, case):
    folder, d = case
    counts, holding = defaultdict(Counter), defaultdict(list)
    for r in d.current:
        own = d.nouns(r["body"])
        counts[d.community(r)].update(own)
        for word in set(own):
            holding[d.community(r), word].append(r)
    expected = []
    for community, own in counts.items():
        for word, _, _ in brute.top(own, 100):
            best = sorted(holding[community, word], key=lambda r: (r["score"], r["created_utc"], r["id"].encode()))
            expected += [(community, word, rank, r["id"], r["link_id"], r["score"], r["body"])
                         for rank, r in enumerate(best[:-4:-1], 1)]
    assert sorted(map(tuple, noun_reports.noun_example_comments(spark, folder).collect())) == sorted(expected)


def files(path: str) -> dict[str, int]:
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def test_erasing_leaves_other_files_alone(spark, tables, tmp_path):
    # Made up: c1 is deleted later, c2 edited, c3 restored after its deletion.
    rows = feed_rows(["one", "two", "three", "[deleted]"], step=3600.0)
    late = lambda i, body: rows[i] | {"body": body, "received_at": ts(1709251200.0 + 90_000 + i)}
    tables.feed(rows + [late(1, "[deleted]"), late(2, "edited"), late(3, "back")])
    path = str(tmp_path / "arrivals")
    retention.land_arrivals(spark, tables.root, path, "2024-03-01 12:00:00")
    before = files(path)
    retention.erase_comments(spark, path, retention.deleted_comments(retention.read_feed(spark, tables.root)))
    after = files(path)
    assert len(before) == 4 and len(before.items() & after.items()) == 3
    assert {(r.id, r.comment) for r in retention.read_arrivals(spark, path).collect()} == {
        ("c0", "one"), ("c2", "three"), ("c3", "[deleted]")}
    assert not any(b"two" in open(f, "rb").read() for f in after)


def test_roll_up_old_hours(spark, case, tmp_path):
    folder, d = case
    path = str(tmp_path / "periods")
    hourly = defaultdict(Counter)
    for r in d.current:
        hourly[d.community(r), hour(r["created_utc"])].update(d.nouns(r["body"]))
    split, expected = dt.datetime(2024, 3, 24, tzinfo=dt.timezone.utc).timestamp(), defaultdict(lambda: (0, 0))
    for (community, start), own in hourly.items():
        key = ("day", start // 86400 * 86400) if start < split else ("hour", start)
        for word, n, _ in brute.top(own, 100):
            count, hours = expected[community, *key, word]
            expected[community, *key, word] = count + n, hours + 1
    found = lambda table: {(r.community, r.period, r.period_start.replace(tzinfo=dt.timezone.utc).timestamp(), r.word):
                           (r["count"], r.hours) for r in table.collect()}
    assert found(retention.roll_up_old_hours(spark, folder, path)) == expected
    retention.roll_up_hours(spark, path, "2024-03-24")
    assert found(publish.read_back(spark, path, retention.PERIODS_DDL)) == expected


def test_a_stopped_roll_up_is_completed(spark, tables, tmp_path, monkeypatch):
    tables.feed(feed_rows(["cat dog", "cat", "dog house", "cat"], step=40_000.0))
    path, whole = str(tmp_path / "periods"), str(tmp_path / "whole")
    read = lambda folder: sorted(map(tuple, publish.read_back(spark, folder, retention.PERIODS_DDL).collect()))
    for folder in (path, whole):
        retention.publish_hours(spark, tables.root, folder)
    retention.roll_up_hours(spark, whole, "2024-03-02")

    def stop(rows, folder, parts):
        # The first day is gone from the table when the run stops.
        os.rename(f"{folder}/day=2024-03-01", tmp_path / "lost")
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(publish, "publish", stop)
        with pytest.raises(InterruptedError):
            retention.roll_up_hours(spark, path, "2024-03-02")
    assert read(path) != read(whole)
    retention.roll_up_hours(spark, path, "2024-03-02")
    assert read(path) == read(whole)
