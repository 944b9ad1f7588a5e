"""Exact top-k search by inner product with vector-approximation files.

Every component is rounded to one of 16 cells, in which half a byte stands for eight. The cells
bound each inner product from both sides. A search scans the cells first, drops every vector whose
upper bound is below the k-th best lower bound, and reads exact vectors in order of their upper
bound until no unread one can still be among the k best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.vectors import (QUERY_BLOCK, as_matrix, best_rows, dimensions_of, from_bytes,
                                    valid_vectors)

CELLS = 16
SCALE = 1024
ROWS_PER_PART = 16_384

#: Exact vectors read between two looks at the bounds.
_STEP = 64


def exact_neighbours(table: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id",
                     vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """The ``k`` rows of ``table`` with the largest inner product for each row of ``queries``.

    Components are compared as integers, floor(scale * x). Rows with the query's own id are no
    candidates. Returns query_id, rank (from 1), vec_id, score; fewer than ``k`` rows a query only
    if there are fewer candidates. Rows that ``valid_vectors`` leaves out take no part.
    """
    dimensions = dimensions_of(table, id_col, vector_col)
    vectors = valid_vectors(table, id_col, vector_col, dimensions)
    components = [F.col("vector")[i] for i in range(dimensions)]
    ranges = vectors.agg(F.count("*"), F.array(*map(F.min, components)), F.array(*map(F.max, components))
                         ).first()
    parts = 1 + ranges[0] // ROWS_PER_PART
    lowest = np.floor(scale * np.array(ranges[1] if ranges[0] else [0.0] * dimensions))
    highest = np.floor(scale * np.array(ranges[2] if ranges[0] else [0.0] * dimensions))
    width = np.floor((highest - lowest) / CELLS) + 1

    def integers(column: pa.Array) -> np.ndarray:
        return np.floor(scale * as_matrix(column))

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, exact = batch.column(0).to_numpy(), integers(batch.column(1))
                cells = ((exact - lowest) // width).astype(np.uint8)
                halves = np.pad(cells, ((0, 0), (0, dimensions % 2)))
                packed = halves[:, ::2] | halves[:, 1::2] << 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(ids[0] % parts)], pa.int32()), pa.array([ids.tobytes()]),
                     pa.array([packed.tobytes()]), pa.array([exact.astype(np.int64).tobytes()])],
                    ["part", "ids", "cells", "vectors"])

    def blocks_of_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, QUERY_BLOCK):
                own = batch.slice(start, QUERY_BLOCK)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([own.column(0).to_numpy().tobytes()]),
                     pa.array([integers(own.column(1)).astype(np.int64).tobytes()])],
                    ["query_ids", "queries"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, cells, exact, query_ids, asked in zip(*batch.columns):
                found = _search_block(
                    from_bytes(ids, "i8"), from_bytes(cells, "u1", (dimensions + 1) // 2),
                    from_bytes(exact, "i8", dimensions), from_bytes(query_ids, "i8"),
                    from_bytes(asked, "i8", dimensions), lowest, width, k)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found],
                                                 ["query_id", "vec_id", "score"])

    data = vectors.mapInArrow(approximate, "part int, ids binary, cells binary, vectors binary")
    asked = valid_vectors(queries, id_col, vector_col, dimensions).mapInArrow(
        blocks_of_queries, "query_ids binary, queries binary").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    scores = data.join(asked, "part").select("ids", "cells", "vectors", "query_ids", "queries").mapInArrow(
        search, "query_id long, vec_id long, score long")
    return best_rows(scores, k, F.col("score")).select("query_id", "rank", "vec_id", "score")


def _search_block(ids: np.ndarray, cells: np.ndarray, exact: np.ndarray, query_ids: np.ndarray,
                  queries: np.ndarray, lowest: np.ndarray, width: np.ndarray, k: int
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best rows of one block: query ids, row ids, scores."""
    numbers = np.stack([cells & 15, cells >> 4], axis=2).reshape(len(cells), -1)[:, :len(lowest)]
    low = lowest + numbers * width
    high = low + width - 1
    positive, negative = np.maximum(queries, 0.0), np.minimum(queries, 0.0)
    at_most = positive @ high.T + negative @ low.T
    at_least = positive @ low.T + negative @ high.T
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for query_id, query, upper, lower in zip(query_ids, queries, at_most, at_least):
        others = np.flatnonzero(ids != query_id)
        if len(others) > k:
            sure = np.partition(lower[others], -k)[-k]
            others = others[upper[others] >= sure]
        others = others[np.argsort(-upper[others])]
        scores = np.empty(0, np.int64)
        for start in range(0, len(others), _STEP):
            if len(scores) >= k and upper[others[start]] < np.partition(scores, -k)[-k]:
                break
            scores = np.append(scores, exact[others[start:start + _STEP]] @ query)
        read = others[:len(scores)]
        best = np.lexsort((ids[read], -scores))[:k]
        found.append((np.full(len(best), query_id), ids[read[best]], scores[best]))
    return tuple(np.concatenate(column) for column in zip(*found))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest rows of the ``embeddings`` table for every hundredth vec_id."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return exact_neighbours(table, table.where("vec_id % 100 = 0"), 10)
