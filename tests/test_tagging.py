"""The rule tagger, the trained tagger and transformation-rule learning."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from threadlens.functions.tagging import suffix_tag


@pytest.mark.parametrize("word,tag", [
    ("2024", "CD"), ("😀", "SYM"), ("—", "SYM"), ("looming", "VBG"), ("ing", "NN"), ("king", "NN"),
    ("raised", "VBD"), ("red", "NN"), ("quickly", "RB"), ("fly", "NN"), ("famous", "JJ"), ("ous", "NN"),
    ("taxes", "NNS"), ("crisis", "NN"), ("glass", "NN"), ("bus", "NN"), ("government", "NN"),
    ("budget", "NN"), ("useless", "JJ"), ("able", "NN"), ("kable", "NN"), ("sable", "NN"), ("usable", "JJ"),
])
def test_suffix_rules(spark, word, tag):
    df = spark.createDataFrame([(word,)], "w string")
    assert df.select(suffix_tag("w").alias("t")).first().t == tag


@pytest.fixture
def tables_dir_of_sentences(spark, tmp_path):
    spark.createDataFrame([("s1", "train", ["a", "dog"], ["DT", "NN"])],
                          "sentence_id string, split string, tokens array<string>, tags array<string>"
                          ).write.parquet(f"{tmp_path}/tagged_sentences.parquet")
    return str(tmp_path)


def _greedy_rules(sentences, min_score=2):
    """The same rules in plain Python: each time the best of all, on the tags as changed so far."""
    looks = {"prev_tag": (-1, 2), "next_tag": (1, 2), "prev2_tag": (-2, 2), "prev_word": (-1, 0), "next_word": (1, 0)}
    sentences, rules = [[list(part) for part in s] for s in sentences], []

    def context(s, i, template):
        offset, part = looks[template]
        return s[part][i + offset] if 0 <= i + offset < len(s[part]) else "<s>" if offset < 0 else "</s>"

    while True:
        at = [(s, i, t, context(s, i, t)) for s in sentences for i in range(len(s[0])) for t in looks]
        good = Counter((t, c, s[2][i], s[1][i]) for s, i, t, c in at if s[2][i] != s[1][i])
        bad = Counter((t, c, s[2][i]) for s, i, t, c in at if s[2][i] == s[1][i])
        score, rule = min(((bad[r[:3]] - n, r) for r, n in good.items()), default=(0, None))
        if -score < min_score:
            return rules
        for s, i, t, c in at:
            if (t, c, s[2][i]) == rule[:3]:
                s[2][i] = (rule[3],)  # marked until all contexts are judged
        for s in sentences:
            s[2] = [tag[0] if isinstance(tag, tuple) else tag for tag in s[2]]
        rules.append((*rule, good[rule], bad[rule[:3]], sum(g != t for s in sentences for g, t in zip(s[1], s[2]))))
