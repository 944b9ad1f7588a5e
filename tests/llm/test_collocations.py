"""Phrase mining against counts of all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from threadlens.llm import collocations

SCHEMA = "lang string, text string, phrase string"


def _expected(rows, threshold: int, phrases: int) -> list[tuple]:
    counts, totals, found = defaultdict(Counter), Counter(), []
    for lang, text, _ in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    for lang, own in counts.items():
        frequent = {phrase: a for phrase, a in own.items() if a >= threshold}
        covered = {phrase[i:i + n] for phrase, a in frequent.items() for n in range(2, len(phrase))
                   for i in range(len(phrase) - n + 1) if a >= frequent[phrase[i:i + n]]}
        scored = []
        for phrase, a in frequent.items():
            if len(phrase) > 1 and phrase not in covered:
                score, cut = min((1000 * a * totals[lang] // (frequent[phrase[:k]] * frequent[phrase[k:]]), k)
                                 for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), frequent[phrase[:cut]], frequent[phrase[cut:]]))
        found += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:phrases], 1)]
    return sorted(found)


def _rows() -> list[tuple]:
    pick, words = random.Random(4), ["Sun", "sun", "moon", "é", "É", "star\x1c", "the", "of", " ", "night"]
    rows = [(pick.choice(["en", "en", "en", "und", None, ""]),
             "".join(pick.choice(words) + pick.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r"])
                     for _ in range(pick.randint(0, 40))), "x") for _ in range(300)]
    # A phrase that becomes frequent late, one that only occurs within a longer one, and repeated rows.
    late = [("en", "once in a blue moon", "x")] * 12
    return rows + [(None, None, None), ("en", "", ""), ("fr", "seul", "x")] + late


@pytest.mark.parametrize("threshold, parts", [(10, 1), (10, 7), (3, 4)])
def test_collocations_equal_brute_force(spark, threshold, parts):
    rows = _rows()
    found = collocations.collocations(spark.createDataFrame(rows, SCHEMA).repartition(parts), threshold, phrases=200)
    assert sorted(map(tuple, found.collect())) == _expected(rows, threshold, 200)


def test_phrases_are_counted_alike_with_shared_places_and_short_pages(spark, monkeypatch):
    monkeypatch.setattr(collocations, "_place", lambda hashes: (hashes % 5).astype("int32") * 300_000)
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    found = collocations.collocations(docs, 10, phrases=200)
    assert sorted(map(tuple, found.collect())) == _expected(rows, 10, 200)


def test_a_phrase_enters_no_earlier_than_its_parts():
    hashes, codes = np.array([7, 1 << 60], np.uint64), np.array([0, 1, 1, 1, 1, 1, 0], np.int32)
    since = np.ones(1 << 24, np.uint8)
    places = {length: own[0] for length, _, own, _ in collocations._known_phrases(hashes, codes, since, 3)}
    since[places[2]] = 3  # three words have been at a frequent place from the first step on
    entered = {length: own.tolist() for length, _, _, own in collocations._known_phrases(hashes, codes, since, 4)}
    assert entered == {1: [0] * 5, 2: [1] * 4, 3: [3] * 3, 4: [3] * 2}


def test_pages_end_between_phrases(monkeypatch):
    monkeypatch.setattr(collocations, "_PAGE_BYTES", 10)
    assert list(collocations._pages(b"ab cd.ef gh.a very long phrase.x")) == [
        b"ab cd.", b"ef gh.", b"a very long phrase.", b"x"]


def test_nothing_to_count(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
