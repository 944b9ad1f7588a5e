"""Plain-Python versions of the text rules, used as an independent check of the Spark jobs."""

from __future__ import annotations

import re
import string
from collections import Counter

PUNCT = string.punctuation
CURLY = "’"
ASCII_WS = re.compile(r"[ \t\n\r\x0b\x0c]+")
# Characters with the Unicode White_Space property.
UNICODE_WS = re.compile("[\t\n\x0b\x0c\r \x85\xa0  -     　]+")
QUOTES = "«»“”‘„"
FUSED = {"cannot": ["can", "not"], "gimme": ["gim", "me"], "gonna": ["gon", "na"],
         "gotta": ["got", "ta"], "lemme": ["lem", "me"], "wanna": ["wan", "na"]}
NOUNS = {"NN", "NNS", "NNP", "NNPS"}
TOMBSTONES = {"[deleted]", "[removed]"}


def words(body: str) -> list[str]:
    s = body.lower().translate(str.maketrans("", "", PUNCT))
    return [w for w in ASCII_WS.split(s) if w]


def treebank(body: str) -> list[str]:
    s = body.lower().translate(str.maketrans("", "", PUNCT + CURLY))
    for q in QUOTES:
        s = s.replace(q, f" {q} ")
    out = []
    for t in UNICODE_WS.split(s):
        if t:
            out.extend(FUSED.get(t, [t]))
    return out


def ml_tokenize(body: str) -> list[str]:
    s = body.lower()
    s = re.sub(r"[ \t\n\r\x0b\x0c]+\Z", "", s)
    if s == "" and body != "":
        return []
    return re.split(r"[ \t\n\r\x0b\x0c]", s)


def tag(word: str, lexicon: dict[str, str]) -> str:
    if word in lexicon:
        return lexicon[word]
    if re.fullmatch(r"[0-9]+", word):
        return "CD"
    if not any(c.isalpha() for c in word):
        return "SYM"
    n = len(word)
    if n >= 6 and word.endswith("ing"):
        return "VBG"
    if n >= 5 and word.endswith("ed"):
        return "VBD"
    if n >= 5 and word.endswith("ly"):
        return "RB"
    for suf in ("ous", "ful", "ive", "able", "ible", "less"):
        if word.endswith(suf) and n >= len(suf) + 2:
            return "JJ"
    if n >= 2 and word.endswith("s") and word[-2] not in "isu":
        return "NNS"
    return "NN"


def nouns(body: str, stops: set[str], lexicon: dict[str, str]) -> list[str]:
    toks = [t for t in treebank(body) if t.lower() not in stops]
    return [t for t in toks if tag(t, lexicon) in NOUNS]


def latest(rows: list[dict]) -> list[dict]:
    best: dict[str, dict] = {}
    for r in rows:
        cur = best.get(r["id"])
        if cur is None or r["received_at"] > cur["received_at"]:
            best[r["id"]] = r
    return list(best.values())


def alive(rows: list[dict]) -> list[dict]:
    return [r for r in rows if r["body"] is not None and r["body"] not in TOMBSTONES]


def top(counter: Counter, k: int | None) -> list[tuple[str, int, int]]:
    items = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    if k is not None:
        items = items[:k]
    return [(w, c, i + 1) for i, (w, c) in enumerate(items)]
