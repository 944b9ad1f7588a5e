"""Substring dedup: remove passages of 50 or more words that an earlier document also holds.

A suffix of a document is its text from some word on. In a suffix tree of all documents, the
suffixes below an inner node at least 50 words deep begin with the same passage, so such nodes are
the repeated passages. One tree of a large corpus fits nowhere, so it is built in parts:

1. Each suffix belongs to the subtree of its prefix. Prefixes have 25 to 50 words: they end with
   the stretch of 25 words that has the smallest hash in the suffix's first 50 words. Equal
   passages have equal prefixes wherever they occur.
2. Subtrees whose closing stretch occurs in one document alone cannot branch between documents.
   They are pruned first, by counting a few of these stretches a document instead of all suffixes.
3. The suffixes left are hashed by prefix into groups and sorted, which puts the leaves of every
   subtree side by side in tree order. A run of leaves that agree on 50 words is a deep inner node;
   all its leaves but those of the smallest document id begin a repeated passage. A task first
   merges the leaves of its own documents, so a passage found everywhere costs one leaf a task.

Documents with the same words throughout are found by a hash of the whole, and only the smallest
id among them takes part in the tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.words import hash_words, mix, split_words, text_bytes
from threadlens.session import work_dir

PASSAGE = 50
STRETCH = 25

#: Words handled at once inside a task, and suffixes merged at once.
_WORDS_AT_ONCE = 500_000
_LEAVES_AT_ONCE = 1_000_000

_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class Suffixes:
    """The suffixes of some documents that are at least ``passage`` words long.

    document: position of each suffix's document in the input
    start: its first word there
    stretch: hash of the stretch that closes its prefix
    prefix, path: hashes of its prefix and of its first ``passage`` words
    """

    def __init__(self, documents: list[np.ndarray], passage: int, stretch: int):
        lengths = np.array([len(words) for words in documents])
        words = mix(np.concatenate(documents))
        up = _powers(_BASE, len(words) + 1)
        sums = np.append(np.uint64(0), np.cumsum(words * _powers(_INVERSE, len(words))))

        def hashes(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            return mix((sums[end] - sums[start]) * up[start])

        document = np.repeat(np.arange(len(documents)), lengths)
        first = np.repeat(np.cumsum(lengths) - lengths, lengths)
        places = np.arange(len(words))
        left = np.repeat(np.cumsum(lengths), lengths) - places
        own = np.flatnonzero(left >= passage)
        self.document, self.start = document[own], (places - first)[own]
        if not len(own):
            self.stretch = self.prefix = self.path = np.empty(0, np.uint64)
            return
        every = np.arange(len(words) - stretch + 1)
        stretches = hashes(every, every + stretch)
        choice = np.lib.stride_tricks.sliding_window_view(stretches, passage - stretch + 1)[own].argmin(axis=1)
        self.stretch = stretches[own + choice]
        self._hashes, self._own, self._closing, self._passage = hashes, own, own + choice + stretch, passage

    def leaves(self, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Prefix and path hashes of the suffixes numbered ``among``."""
        own = self._own[among]
        return self._hashes(own, self._closing[among]), self._hashes(own, own + self._passage)


def _in_chunks(words: Iterator[tuple[int, np.ndarray]]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Ids and word hashes of documents, about ``_WORDS_AT_ONCE`` words at a time."""
    ids, documents, held = [], [], 0
    for doc_id, hashes in words:
        ids.append(doc_id)
        documents.append(hashes)
        held += len(hashes)
        if held >= _WORDS_AT_ONCE:
            yield np.array(ids), documents
            ids, documents, held = [], [], 0
    if ids:
        yield np.array(ids), documents


def _merge_leaves(doc: np.ndarray, start: np.ndarray, prefix: np.ndarray, path: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Sort leaves into tree order, and tell which repeat a leaf of a smaller document."""
    order = np.lexsort((start, doc, path, prefix))
    new = np.append(True, (np.diff(prefix[order]) != 0) | (np.diff(path[order]) != 0))
    smallest = doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    return order, doc[order] != smallest


def repeated_starts(docs: DataFrame, passage: int = PASSAGE, stretch: int = STRETCH) -> DataFrame:
    """Where repeated passages begin: doc_id, starts (word numbers), copied.

    ``docs`` has the columns doc_id and text. ``copied`` is true, and ``starts`` NULL, where the
    whole document has the words of one with a smaller id. Documents without repeats have no row.
    """
    spark = docs.sparkSession

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals: list[tuple[int, int]] = []

            def words() -> Iterator[tuple[int, np.ndarray]]:
                for i, text in enumerate(text_bytes(batch.column(1))):
                    hashes = hash_words(split_words(text))
                    total = xxhash.xxh3_128_intdigest(hashes.tobytes())
                    totals.append((total >> 64, total & (1 << 64) - 1))
                    yield i, hashes if len(hashes) >= passage else hashes[:0]

            stretches: list[np.ndarray] = []
            for _, documents in _in_chunks(words()):
                found = Suffixes(documents, passage, stretch)
                ends = np.searchsorted(found.document, np.arange(1, len(documents)))
                stretches += [np.unique(own) for own in np.split(found.stretch, ends)]
            offsets = np.cumsum([0] + [len(own) for own in stretches])
            values = np.concatenate(stretches or [np.empty(0, np.uint64)]).view(np.int64)
            a, b = np.array(totals, np.uint64).reshape(-1, 2).T.copy().view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(a), pa.array(b),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))],
                ["doc_id", "a", "b", "stretches"])

    path = work_dir(spark, "document-outlines")
    schema = "doc_id long, a long, b long, stretches array<long>"
    docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(outline, schema).where(
        "size(stretches) > 0").write.parquet(path)
    outlines = spark.read.schema(schema).parquet(path)

    firsts = outlines.groupBy("a", "b").agg(F.min("doc_id").alias("first"))
    compared = outlines.join(firsts, ["a", "b"])
    copies = compared.where("doc_id > first").select("doc_id").distinct()
    closing = compared.where("doc_id = first").select("doc_id", F.explode("stretches").alias("stretch"))
    shared = closing.groupBy("stretch").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("stretch")
    branching = closing.join(shared, "stretch").groupBy("doc_id").agg(F.collect_set("stretch").alias("stretches"))

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Leaves of the documents' suffixes; ``repeats`` marks those that are settled already."""
        held: list[tuple[np.ndarray, ...]] = []

        def merged() -> pa.RecordBatch:
            doc, start, prefix, path = (np.concatenate(x) for x in zip(*held))
            held.clear()
            order, repeats = _merge_leaves(doc, start, prefix, path)
            return pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (prefix[order].view(np.int64), path[order].view(np.int64),
                                       doc[order], start[order].astype(np.int32), repeats)],
                ["prefix", "path", "doc_id", "start", "repeats"])

        for batch in batches:
            wanted = np.unique(batch.column(2).flatten().to_numpy().view(np.uint64))
            words = ((doc_id, hash_words(split_words(text))) for doc_id, text in zip(
                batch.column(0).to_pylist(), text_bytes(batch.column(1))))
            for ids, documents in _in_chunks(words):
                found = Suffixes(documents, passage, stretch)
                own = np.flatnonzero(np.isin(found.stretch, wanted))
                if len(own):
                    held.append((ids[found.document[own]], found.start[own], *found.leaves(own)))
                if sum(len(part[0]) for part in held) >= _LEAVES_AT_ONCE:
                    yield merged()
        if held:
            yield merged()

    def read_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Starts of repeated passages, from leaves in tree order."""
        node, smallest = None, None
        for batch in batches:
            prefix, path, doc, start, repeats = (x.to_numpy(zero_copy_only=False) for x in batch.columns)
            if not len(doc):
                continue
            new = np.append((prefix[0], path[0]) != node, (np.diff(prefix) != 0) | (np.diff(path) != 0))
            at = np.flatnonzero(new)
            first = np.append(smallest if smallest is not None else doc[0], doc[at])[np.cumsum(new)]
            node, smallest = (prefix[-1], path[-1]), first[-1]
            own = repeats | (doc != first)
            yield pa.RecordBatch.from_arrays([pa.array(doc[own]), pa.array(start[own])], ["doc_id", "start"])

    leaves = docs.select("doc_id", "text").join(branching, "doc_id").select(
        "doc_id", "text", "stretches").mapInArrow(
        grow, "prefix long, path long, doc_id long, start int, repeats boolean")
    # Settled leaves need no neighbours, so they are dealt out evenly.
    group = F.when(F.col("repeats"), F.xxhash64("doc_id", "start")).otherwise(F.col("prefix"))
    starts = leaves.repartition(group).sortWithinPartitions("prefix", "path", "doc_id").mapInArrow(
        read_nodes, "doc_id long, start int").groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    return starts.withColumn("copied", F.lit(False)).unionByName(
        copies.select("doc_id", F.lit(None).cast("array<int>").alias("starts"), F.lit(True).alias("copied")))


def drop_repeated_passages(docs: DataFrame, passage: int = PASSAGE, stretch: int = STRETCH,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word of a passage of ``passage`` words that a smaller document id also holds.

    Passages are judged on the input, not on what other removals leave. Returns the rows of
    ``docs`` with the kept words, joined by one space, as text, and the columns n_words (before)
    and n_removed. A NULL text has no words. Documents with a NULL id stay whole and count for
    nobody else. Ids are expected to be unique.
    """
    keyed = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = repeated_starts(keyed, passage, stretch).select(
        F.col("doc_id").alias("_id"), F.col("starts").alias("_starts"), F.col("copied").alias("_copied"))

    @F.pandas_udf("text string, n_words long, n_removed long")
    def keep(texts: pd.Series, starts: pd.Series, copied: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own, whole in zip(texts, starts, copied):
            words = split_words((text or "").encode())
            kept = words
            if whole:
                kept = []
            elif own is not None and len(own):
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, own, 1)
                np.add.at(change, own + passage, -1)
                kept = list(compress(words, np.cumsum(change) == 0))
            rows.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    return (docs.drop("n_words", "n_removed")
            .join(found, F.col(id_col) == F.col("_id"), "left")
            .withColumn("_kept", keep(text_col, "_starts", F.coalesce("_copied", F.lit(False))))
            .withColumn(text_col, F.col("_kept.text"))
            .select(*[name for name in docs.columns if name not in ("n_words", "n_removed")],
                    "_kept.n_words", "_kept.n_removed"))


def repeated_passage_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages leaves of each document of the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
