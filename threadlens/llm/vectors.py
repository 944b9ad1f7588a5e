"""Vectors in blocks: valid rows of a vector column, packed so that tasks multiply matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries in one block at most; a data block is one Arrow batch, of at most 10,000 rows.
QUERY_BLOCK = 512


def valid_vectors(table: DataFrame, id_col: str, vector_col: str, dimensions: int) -> DataFrame:
    """Columns ``id`` and ``vector`` (doubles) of the rows that can take part in a search.

    Rows with a NULL id or vector, a NULL, infinite or NaN component, or another number of
    components than ``dimensions`` take no part.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(F.col(id_col).isNotNull() & (F.size(vector_col) == dimensions) & finite).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))


def dimensions_of(table: DataFrame, id_col: str, vector_col: str) -> int:
    """The most frequent number of components, the larger of equally frequent ones; 0 without vectors."""
    sizes = table.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0)).groupBy(
        F.size(vector_col).alias("size")).count()
    return sizes.agg(F.max_by("size", F.struct("count", "size"))).first()[0] or 0


def as_matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def from_bytes(content: pa.Scalar, dtype: str, columns: int | None = None) -> np.ndarray:
    """The array in a binary value, as a matrix if ``columns`` is given."""
    values = np.frombuffer(content.as_py(), dtype)
    return values if columns is None else values.reshape(-1, columns)


def best_rows(scores: DataFrame, k: int, score: Column) -> DataFrame:
    """The ``k`` best rows of each query_id with their rank, ties to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(score.desc(), "vec_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
