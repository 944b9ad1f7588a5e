"""Discussions of threads against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

import brute
from handmade import feed_rows
from test_against_brute_force import Data
from threadlens.plans import discussions


def expected_discussions(d: Data) -> list[tuple]:
    threads = defaultdict(list)
    for r in brute.latest(d.feed):
        threads[r["link_id"]].append(r)
    found = []
    for link, rows in threads.items():
        rows.sort(key=lambda r: r["created_utc"])
        runs = []
        for r in rows:
            if not runs or r["created_utc"] - runs[-1][-1]["created_utc"] > 3600:
                runs.append([])
            runs[-1].append(r)
        for run in runs:
            nouns = Counter(w for r in brute.alive(run) for w in d.nouns(r["body"]))
            found.append((link, run[0]["created_utc"], run[-1]["created_utc"], len(run),
                          [w for w, _, _ in brute.top(nouns, 5)]))
    return sorted(found)


def found_discussions(spark, folder: str) -> list[tuple]:
    seconds = lambda time: time.replace(tzinfo=dt.timezone.utc).timestamp()
    return sorted((r.link_id, seconds(r.started), seconds(r.ended), r.comments, r.nouns)
                  for r in discussions.thread_discussions(spark, folder).collect())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_thread_discussions(spark, data_root, name):
    folder = f"{data_root}/{name}"
    assert found_discussions(spark, folder) == expected_discussions(Data(folder))


def test_pauses_of_an_hour_and_a_second_more(spark, tables):
    rows = feed_rows(["cat", "dog dog", None, "[deleted]", "house", ""])
    for row, at in zip(rows, (0, 3600, 7200, 10801, 90_000, 200_000)):
        row |= {"link_id": "t3_x", "created_utc": 1709251200.0 + at}
    tables.feed(rows)
    assert [(r[1] - 1709251200, r[2] - 1709251200, *r[3:]) for r in found_discussions(spark, tables.root)] == [
        (0, 7200, 3, ["dog", "cat"]), (10801, 10801, 1, []), (90_000, 90_000, 1, ["house"]), (200_000, 200_000, 1, [])]
