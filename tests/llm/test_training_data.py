"""The training-data operators on small handmade tables with odd rows, against plain Python."""

from __future__ import annotations

import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from threadlens.llm import (exact_search, mixing, near_duplicates, packing, quality,
                            repeated_lines, repeated_passages, token_files, toxicity, tree_search)
from threadlens.llm.words import WordTokenizer, default_tokenizer_path
from threadlens.session import work_dir

SCHEMA = "doc_id long, text string, source string, size string, start string"


def _words(seed: int, n: int) -> list[str]:
    return [f"w{random.Random(seed * 100_003 + i).randrange(5000)}" for i in range(n)]


PASSAGE = " ".join(_words(1, 60))
LONG = " ".join(_words(2, 6000))
TEXTS = [
    (1, f"Shared line of text\n{PASSAGE} end"), (2, f"other {PASSAGE}\n  SHARED line of text\t"),
    (3, None), (4, ""), (5, LONG), (6, LONG), (7, LONG + " tail"), (8, "\n\n"), (9, "one"), (10, "one"),
    (11, "İstanbul. ΣΑΣ, don't <|endoftext|>, é́. 你好"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns named like the operators' own, a NULL source."""
    rows = [(i, text, None if i % 4 == 0 else f"s{i % 3}", "x", "y") for i, text in TEXTS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("ids", [
    [], [5], [7] * 300, list(range(1000)), [0, 2 ** 32 - 1] * 200, [3] * 127 + [49_407]])
def test_packed_blocks_round_trip(ids):
    ids = np.array(ids, np.uint32)
    payload = token_files.pack(ids)
    assert token_files.unpack(payload).tolist() == ids.tolist()
    assert token_files.unpack(payload, 1, 2).tolist() == ids[128:256].tolist()


def test_token_files_hold_the_tokenizer_ids(spark, docs, empty):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    for table, texts in ((docs, TEXTS), (empty, [])):
        path = work_dir(spark, "test-tokens")
        token_files.write_token_files(table, path, default_tokenizer_path(), end_id=2)
        start, expected = 0, []
        for doc_id, text in texts:
            ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
            expected.append((doc_id, start, ids))
            start += len(ids)
        found = token_files.read_token_files(spark, path).orderBy("doc_id").collect()
        assert [tuple(row) for row in found] == expected
        assert token_files.token_digests(spark, path).count() == len(texts)


def test_remembered_words_have_the_tokenizer_ids():
    with open(default_tokenizer_path(), encoding="utf-8") as file:
        own = WordTokenizer(file.read())
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    pick = random.Random(1)
    for _ in range(20_000):
        text = "".join(pick.choices(["İ", ".", ",", " ", "a", "B", "Σ", "é", "e\u0301", "\u0958", "9", "'s", "\n"],
                                    k=pick.randint(0, 8)))
        assert np.frombuffer(own.encode(text), "<u4").tolist() == tokenizer.encode(
            text, add_special_tokens=False).ids, text


def test_repeated_lines_stay_in_the_first_document(docs, empty):
    found = {row["doc_id"]: row for row in repeated_lines.drop_repeated_lines(docs).collect()}
    assert found[1]["n_dropped"] == 0 and found[2]["n_dropped"] == 1
    assert found[2]["text"] == f"other {PASSAGE}"
    assert (found[3]["text"], found[3]["n_lines"], found[8]["n_lines"]) == ("", 1, 3)
    assert found[6]["text"] == "" and found[10]["text"] == "one"
    assert repeated_lines.drop_repeated_lines(docs, min_documents=3).agg({"n_dropped": "sum"}).first()[0] == 0
    assert repeated_lines.drop_repeated_lines(empty).count() == 0


def test_repeated_passages_equal_brute_force(docs, empty):
    first: dict[tuple[str, ...], int] = {}
    words = {doc_id: (text or "").split() for doc_id, text in TEXTS}
    for doc_id, own in words.items():
        for i in range(len(own) - 49):
            first.setdefault(tuple(own[i:i + 50]), doc_id)
    for row in repeated_passages.drop_repeated_passages(docs).collect():
        own = words[row["doc_id"]]
        removed = {j for i in range(len(own) - 49) if first[tuple(own[i:i + 50])] < row["doc_id"]
                   for j in range(i, i + 50)}
        assert row["text"] == " ".join(w for i, w in enumerate(own) if i not in removed)
        assert (row["n_words"], row["n_removed"]) == (len(own), len(removed))
    assert repeated_passages.drop_repeated_passages(empty).count() == 0


def test_near_duplicates_equal_all_pairs(spark, empty):
    base, rows = _words(3, 120), [(100, None), (101, ""), (102, "a"), (103, "A"), (104, "a b")]
    for doc_id in range(40):
        words = list(base)
        for place in range(doc_id % 14):
            words[(doc_id * 7 + place * 9) % 120] = f"changed{doc_id}x{place}"
        rows.append((doc_id, " ".join(words)))
    sets = {doc_id: set(zip(words, words[1:])) if len(words) > 1 else set(words)
            for doc_id, text in rows for words in [(text or "").lower().split()]}
    group = {doc_id: doc_id for doc_id in sets}
    for x, y in itertools.combinations(sorted(sets), 2):
        if sets[x] and 100 * len(sets[x] & sets[y]) >= 80 * len(sets[x] | sets[y]) and group[x] != group[y]:
            low, high = sorted((group[x], group[y]))
            group = {doc_id: low if own == high else own for doc_id, own in group.items()}
    found = near_duplicates.near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id long, text string"), words=2).collect()
    assert {row["doc_id"]: row["component_id"] for row in found} == group
    assert {row["doc_id"]: row["n_shingles"] for row in found} == {i: len(own) for i, own in sets.items()}
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def _edited(words: list[str], name: str, places: list[int]) -> str:
    edited = list(words)
    for place in places:
        edited[place] = f"{name}x{place}"
    return " ".join(edited)


def test_edited_copies_join_through_their_original(spark):
    """4,000 copies with edits of their own: each is similar to the original, few to each other."""
    base, draw = _words(5, 200), random.Random(5)
    rows = [(4000, " ".join(base))] + [
        (i, _edited(base, f"e{i}", draw.sample(range(200), 20))) for i in range(4000)]
    found = near_duplicates.near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id long, text string"), words=1)
    assert found.where("component_id = 0").count() == 4001


def test_pairs_are_found_when_signatures_promise_none(spark, monkeypatch):
    """300 documents choose one of two words at 400 places; only 20 added ones are similar enough to another."""
    monkeypatch.setattr(near_duplicates, "_MARGIN", -1.0)
    draw = np.random.default_rng(6)
    choices = draw.random((300, 400)) < 0.125
    partners = choices[:20].copy()
    for own in partners:
        own[draw.choice(400, 40, replace=False)] ^= True
    rows = [(i, " ".join(f"{'b' if choice else 'a'}{place}" for place, choice in enumerate(own)))
            for i, own in enumerate(np.concatenate([choices, partners]).tolist())]
    found = near_duplicates.near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id long, text string"), words=1)
    assert {(row["doc_id"], row["component_id"]) for row in found.where("not kept").collect()} == {
        (300 + i, i) for i in range(20)}


def test_prefixes_of_similar_sets_share_shingles():
    draw = np.random.default_rng(7)
    for size in [*range(1, 40), 500]:
        both = np.unique(draw.integers(0, 1 << 63, size, np.uint64))
        apart = np.unique(draw.integers(0, 1 << 63, size // 4, np.uint64))  # similarity 0.8 or just above
        cut = draw.integers(0, len(apart) + 1)
        x, y = (np.sort(np.append(both, own)) for own in (apart[:cut], apart[cut:]))
        frequent = np.sort(draw.choice(both, size // 2, replace=False)), draw.integers(2, 9, size // 2)
        shared = np.intersect1d(*(near_duplicates.prefix(own, frequent, 80) for own in (x, y)))
        assert len(shared) >= min(near_duplicates.COMMON, size)


def test_plans_hold_every_piece_once():
    draw = random.Random(4)
    for _ in range(200):
        capacity = draw.choice([7, 12, 30])
        counts = Counter({draw.randint(1, capacity): draw.randint(1, 9) for _ in range(draw.randint(0, 8))})
        planned: Counter[int] = Counter()
        for layout, n in packing.plan_sequences(dict(counts), capacity):
            assert n > 0 and sum(length * each for length, each in layout) <= capacity
            planned.update({length: sum(e for l, e in layout if l == length) * n for length, _ in layout})
        assert planned == counts


def test_packed_documents_lie_without_gaps(docs, empty):
    packed = packing.pack_documents(docs, default_tokenizer_path(), end_id=1).orderBy(
        "sequence_id", "offset").collect()
    ids = Tokenizer.from_file(default_tokenizer_path()).encode(LONG, add_special_tokens=False).ids + [1]
    assert [row["ids_crc32"] for row in sorted(packed, key=lambda row: row["piece"]) if row["doc_id"] == 5] == [
        zlib.crc32(np.array(ids[i:i + 4096], "<u4").tobytes()) for i in range(0, len(ids), 4096)]
    for _, own in itertools.groupby(packed, key=lambda row: row["sequence_id"]):
        end = 0
        for row in own:
            assert row["offset"] == end
            end += row["length"]
        assert end <= 4096
    assert packing.pack_documents(empty, default_tokenizer_path(), end_id=1).count() == 0


def test_mix_meets_its_targets(spark, empty):
    assert mixing.source_targets({"a": 100, "b": 100, None: 100}) == {"a": 187.5, "b": 75.0, None: 37.5}
    assert mixing.source_targets({"a": 10, "b": 290}) == {"a": 30.0, "b": 270.0}
    rows = [(i, "word " * (i % 9), "abc"[i % 3] if i % 7 else None) for i in range(3000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for row in mixed.groupBy("source").agg({"taken": "sum", "target": "max", "copies": "max"}).collect():
        assert abs(row["sum(taken)"] - row["max(target)"]) <= 9 and row["max(copies)"] <= 3
    assert mixed.count() == 3000
    assert mixing.mix_sources(empty).count() == 0


def _vectors(spark):
    draw = np.random.default_rng(6)
    rows = [(i, draw.normal(size=8).round(1).tolist()) for i in range(900)]
    odd = [(-1, [1.0] * 3), (901, None), (902, [None] + [1.0] * 7), (903, [float("nan")] * 8), (904, [1.0]),
           (None, [1.0] * 8)]
    return dict(rows), spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_exact_search_equals_brute_force(spark):
    vectors, table = _vectors(spark)
    whole = {i: np.floor(1024 * np.array(v)) for i, v in vectors.items()}
    found = exact_search.exact_neighbours(table, table.where("vec_id % 100 = 0"), 10).orderBy("rank").collect()
    for query in range(0, 900, 100):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:10]
        assert [(-row["score"], row["vec_id"]) for row in found if row["query_id"] == query] == best
    assert exact_search.exact_neighbours(table.limit(0), table.limit(0), 10).count() == 0


def test_tree_search_finds_most_neighbours(spark):
    vectors, table = _vectors(spark)
    found = tree_search.near_neighbours(table, table.where("vec_id % 20 = 0"), 20).collect()
    hits = 0
    for query in range(0, 900, 20):
        best = sorted((-float(np.dot(vectors[query], v)), i) for i, v in vectors.items() if i != query)[:20]
        own = {row["vec_id"] for row in found if row["query_id"] == query}
        assert len(own) == 20
        hits += len(own & {i for _, i in best})
    assert hits >= 0.9 * 20 * 45
    assert tree_search.near_neighbours(table.limit(0), table.limit(0), 20).count() == 0


@pytest.mark.parametrize("query, label", [
    (quality.document_quality, "quality"), (toxicity.document_toxicity, "toxic")])
def test_classifiers_on_held_out_documents(spark, data_root, query, label):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(f"{label} is not null")
    rows = query(spark, tables).where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    assert len(rows) > 500
    assert sum(row[0] == row[1] for row in rows) / len(rows) >= 0.97
