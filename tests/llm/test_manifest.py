"""The Merkle manifest against trees built in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from threadlens.llm import manifest

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, node string, position int"


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row) -> str:
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def _tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the digests before and after the node at each level."""
    proofs, places = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for proof, place in zip(proofs, places):
            first = place - place % 3
            proof.append(("".join(leaves[first:place]), "".join(leaves[place + 1:first + 3])))
        leaves = [_hash("".join(leaves[i:i + 3])) for i in range(0, len(leaves), 3)]
        places = [place // 3 for place in places]
    return leaves[0] if leaves else "", proofs


def _expected(rows) -> list[tuple]:
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append(row)
    names = sorted(sources, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: _tree([_leaf(row) for row in sorted(
        sources[name], key=lambda row: (row[0] is not None, row[0] or 0, _leaf(row)))]) for name in names}
    root, upper = _tree([trees[name][0] for name in names])
    found = []
    for name, above in zip(names, upper):
        ordered = sorted(sources[name], key=lambda row: (row[0] is not None, row[0] or 0, _leaf(row)))
        found += [(str(row[0]), _leaf(row), trees[name][0], root, proof + above)
                  for row, proof in zip(ordered, trees[name][1])]
    return sorted(found)


ROWS = [(i, f"s{i % 4 if i % 3 else 0}", f"text é {i}" if i % 7 else None, "x", 1) for i in range(95)]
ROWS += [(200, None, "no source", "x", 1), (201, "", "", "x", 1), (202, "\U0001F600", "a", "x", 1),
         (203, "￮", "b", "x", 1), (300, "s0", "twice", "x", 1), (300, "s0", "twice", "x", 1),
         (300, "s0", "same id", "x", 1), (None, "s0", "no id", "x", 1)]


@pytest.mark.parametrize("rows, levels", [(ROWS, 1), (ROWS, 2), (ROWS, 8), (ROWS[:1], 1), ([], 1)])
def test_manifest_equals_plain_trees(spark, rows, levels):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = manifest.merkle_manifest(docs, COLUMNS, block_levels=levels)
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof])
                  for r in found.collect()) == _expected(rows)


def test_a_proof_finds_out_a_changed_row(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    changed = manifest.row_digest(F.col("doc_id"), F.col("source"), F.concat("text", F.lit("!"))).alias("changed")
    found = manifest.merkle_manifest(docs, COLUMNS, keep=[changed], block_levels=1)
    roots = found.select("root", *[manifest.folded_root(F.col(leaf), F.col("proof")).alias(leaf)
                                   for leaf in ("leaf", "changed")]).collect()
    assert all(row.leaf == row.root for row in roots)
    assert sum(row.changed != row.root for row in roots) == len(ROWS) - sum(row[2] is None for row in ROWS)
