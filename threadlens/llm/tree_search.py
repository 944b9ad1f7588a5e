"""Approximate nearest neighbours with a hierarchical k-means tree, by inner product.

The tree is fitted on a bounded sample; every vector is then filed under one leaf. A query opens
the tree best bin first: a priority queue holds the branches seen so far, the most promising is
opened next, and leaves are visited in that order. How many are visited is calibrated: the number
grows until queries from the sample find the wanted share of their true neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.vectors import (QUERY_BLOCK, as_matrix, best_rows, dimensions_of, from_bytes,
                                    valid_vectors)

#: Vectors that the tree is fitted on, and sample queries that calibrate the number of visits.
SAMPLE_SIZE = 10_000
CALIBRATION_QUERIES = 300
RECALL = 0.97

BRANCHES = 8
LEAF_SIZE = 160  # of the sample


def _split(rows: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Centres of up to ``BRANCHES`` clusters of ``rows``, by k-means."""
    centres = rows[random.choice(len(rows), min(BRANCHES, len(rows)), replace=False)]
    for _ in range(12):
        nearest = _nearest(rows, centres)
        centres = np.stack([rows[nearest == i].mean(axis=0) if (nearest == i).any() else centre
                            for i, centre in enumerate(centres)])
    return centres


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * rows @ centres.T, axis=1)


class KMeansTree:
    """Nodes with the centres of their children; a child is another node or, if negative, a leaf."""

    def __init__(self, sample: np.ndarray, seed: int = 1):
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaves = 0
        self.sizes: list[int] = []
        self.root = self._grow(sample, np.random.default_rng(seed))

    def _grow(self, rows: np.ndarray, random: np.random.Generator) -> int:
        if len(rows) > LEAF_SIZE:
            centres = _split(rows, random)
            nearest = _nearest(rows, centres)
            if len(np.unique(nearest)) > 1:
                node = len(self.centres)
                self.centres.append(centres)
                self.children.append([])
                self.children[node] = [self._grow(rows[nearest == i], random) for i in range(len(centres))]
                return node
        self.leaves += 1
        self.sizes.append(len(rows))
        return -self.leaves

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf (from 0) under which each row is filed."""
        found = np.empty(len(rows), np.int32)
        waiting = [(self.root, np.arange(len(rows)))]
        while waiting:
            node, own = waiting.pop()
            if node < 0:
                found[own] = -node - 1
            elif len(own):
                nearest = _nearest(rows[own], self.centres[node])
                waiting += [(child, own[nearest == i]) for i, child in enumerate(self.children[node])]
        return found

    def visit(self, query: np.ndarray, leaves: int, rows: int = 0) -> list[int]:
        """The leaves that a best-bin-first search opens, until it has seen ``leaves`` of them and
        ``rows`` rows of the sample."""
        queue, found = [(0.0, self.root)], []
        while queue and (len(found) < leaves or rows > 0):
            _, node = heapq.heappop(queue)
            if node < 0:
                found.append(-node - 1)
                rows -= self.sizes[-node - 1]
            else:
                for score, child in zip(self.centres[node] @ query, self.children[node]):
                    heapq.heappush(queue, (-score, child))
        return found

    def visits_for(self, ids: np.ndarray, sample: np.ndarray, k: int, recall: float) -> int:
        """Leaves to visit so that sample queries find a share ``recall`` of their ``k`` nearest."""
        leaf = self.leaf_of(sample)
        needed = []
        for i in range(min(CALIBRATION_QUERIES, len(sample))):
            scores = sample @ sample[i]
            scores[ids == ids[i]] = -np.inf
            order = np.empty(self.leaves, np.int64)
            order[self.visit(sample[i], self.leaves)] = np.arange(self.leaves)
            needed.append(order[leaf[np.argsort(-scores)[:k]]])
        return int(np.quantile(np.concatenate(needed), recall, method="higher")) + 1 if needed else 1


def near_neighbours(table: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id",
                    vector_col: str = "embedding", recall: float = RECALL,
                    sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """About the ``k`` rows of ``table`` with the largest inner product for each row of ``queries``.

    Rows with the query's own id are no candidates. Returns query_id, rank (from 1), vec_id and
    score, the inner product in double precision. Zero vectors and rows that ``valid_vectors``
    leaves out take no part. A query gets fewer than ``k`` rows only if there are fewer candidates.
    """
    spark = table.sparkSession
    dimensions = dimensions_of(table, id_col, vector_col)

    def usable(rows: DataFrame) -> DataFrame:
        return valid_vectors(rows, id_col, vector_col, dimensions).where(F.exists("vector", lambda x: x != 0))

    vectors = usable(table)
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(sample_size).toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample_ids, sample_rows = sample["id"].to_numpy(), np.stack(sample["vector"].to_list())
    tree = KMeansTree(sample_rows)
    # Few candidates: visit all, so that every query finds them.
    visits = tree.visits_for(sample_ids, sample_rows, k, recall) if len(sample) > 20 * k else tree.leaves

    sample_leaf = tree.leaf_of(sample_rows)

    def grouped(leaf: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
        order = np.argsort(leaf, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(leaf[order])) + 1):
            for start in range(0, len(own), size):
                yield int(leaf[own[0]]), own[start:start + size]

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, rows = batch.column(0).to_numpy(), as_matrix(batch.column(1))
                blocks = [(leaf, ids[own].tobytes(), rows[own].tobytes())
                          for leaf, own in grouped(tree.leaf_of(rows), batch.num_rows)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in zip(*blocks)], ["leaf", "ids", "vectors"])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, QUERY_BLOCK):
                batch = whole.slice(start, QUERY_BLOCK)
                ids, rows = batch.column(0).to_numpy(), as_matrix(batch.column(1))
                leaves = [tree.visit(row, visits, k + 1) for row in rows]
                # The k-th best score of the sample in these leaves: at least k rows reach it.
                seen = np.zeros((len(ids), tree.leaves), bool)
                for i, own in enumerate(leaves):
                    seen[i, own] = True
                others = seen[:, sample_leaf] & (sample_ids != ids[:, None])
                scores = np.where(others, rows @ sample_rows.T, -np.inf)
                floor = np.partition(scores, -k, axis=1)[:, -k] if len(sample_ids) >= k else \
                    np.full(len(ids), -np.inf)
                asking = np.repeat(np.arange(len(ids)), [len(x) for x in leaves])
                blocks = [(leaf, ids[asking[own]].tobytes(), rows[asking[own]].tobytes(),
                           floor[asking[own]].tobytes())
                          for leaf, own in grouped(np.concatenate(leaves), QUERY_BLOCK)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in zip(*blocks)], ["leaf", "query_ids", "queries", "floors"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, rows, query_ids, asked, floors in zip(*batch.columns):
                ids, query_ids = from_bytes(ids, "i8"), from_bytes(query_ids, "i8")
                scores = from_bytes(asked, "f8", dimensions) @ from_bytes(rows, "f8", dimensions).T
                # Sums in another order may differ in the last bits.
                close = scores + 1e-9 * np.abs(scores) >= from_bytes(floors, "f8")[:, None]
                query, row = np.nonzero(close & (ids != query_ids[:, None]))
                own = scores[query, row]
                order = np.lexsort((ids[row], -own, query))
                rank = np.arange(len(order)) - np.searchsorted(query, query[order])
                best = order[rank < k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[query[best]]), pa.array(ids[row[best]]), pa.array(own[best])],
                    ["query_id", "vec_id", "score"])

    data = vectors.mapInArrow(file, "leaf long, ids binary, vectors binary")
    asked = usable(queries).mapInArrow(route, "leaf long, query_ids binary, queries binary, floors binary")
    scores = data.join(asked, "leaf").select("ids", "vectors", "query_ids", "queries", "floors").mapInArrow(
        search, "query_id long, vec_id long, score double")
    return best_rows(scores, k, F.col("score")).select("query_id", "rank", "vec_id", "score")


def embedding_near_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the 20 nearest rows of the ``embeddings`` table for every twentieth vec_id."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return near_neighbours(table, table.where("vec_id % 20 = 0"), 20)
