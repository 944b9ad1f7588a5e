"""Quality classifier: regularised quadratic discriminant over document statistics.

Each class is a normal distribution of transformed statistics with its own covariance, shrunk
towards its diagonal. The score is the probability of the good class, from the difference of the
two log densities, whose Mahalanobis distances use Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.labelled import SAMPLE_SIZE, fold, labelled_sample
from threadlens.llm.words import split_words, text_bytes

SHRINKAGE = 0.1
RIDGE = 1e-3
THRESHOLD = 0.5

_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
_DIGITS = bytes(range(48, 58))
_SPACE = b" \t\n\x0b\x0c\r"


def document_statistics(texts: list[bytes]) -> np.ndarray:
    """A row of transformed statistics for each text; all finite, also for an empty text."""
    rows = np.empty((len(texts), 9))
    for i, text in enumerate(texts):
        words = split_words(text)
        n, size = len(words) + 1, len(text) + 1
        letters = size - len(text.translate(None, _LETTERS))
        upper = size - len(text.translate(None, _UPPER))
        digits = size - len(text.translate(None, _DIGITS))
        spaces = size - len(text.translate(None, _SPACE))
        alone = sum(map(bytes.isalnum, words)) if text.isascii() else sum(
            1 for word in words if word[-1:] in _LETTERS)
        rows[i] = (np.log(n), np.log(size / n), np.log((len(set(words)) + 1) / n),
                   np.sqrt(upper / letters), np.sqrt(max(0, size - letters - digits - spaces + 3) / size),
                   np.sqrt(digits / size), np.sqrt(alone / n),
                   np.sqrt(sum(map(bytes.__eq__, words, words[1:])) / n),
                   np.sqrt((text.count(b"\n") + 1) / n))
    return rows


class Undecided:
    """Stands in where there are too few labels to learn from: every document scores one half."""

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.full(len(rows), 0.5)


class QuadraticDiscriminant:
    """Two normal distributions with shrunk covariances."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, shrinkage: float = SHRINKAGE):
        self.center = rows.mean(axis=0)
        self.scale = rows.std(axis=0) + 1e-9
        rows = (rows - self.center) / self.scale
        self.classes = []
        for label in (0, 1):
            own = rows[labels == label]
            covariance = np.cov(own, rowvar=False)
            covariance = (1 - shrinkage) * covariance + shrinkage * np.diag(np.diag(covariance))
            factor = np.linalg.cholesky(covariance + RIDGE * np.eye(rows.shape[1]))
            self.classes.append((own.mean(axis=0), np.linalg.inv(factor),
                                 np.log(len(own) / len(rows)) - np.log(np.diag(factor)).sum()))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        rows = (rows - self.center) / self.scale
        bad, good = (constant - (((rows - mean) @ inverse.T) ** 2).sum(axis=1) / 2
                     for mean, inverse, constant in self.classes)
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def fit_quality_model(sample: DataFrame) -> QuadraticDiscriminant | Undecided:
    """Fit on a bounded sample with the columns ``text`` and ``label`` (1: good).

    If either class has fewer than two documents, nothing can be told: all score 0.5 and so pass.
    """
    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = document_statistics(text_bytes(batch.column(0)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(rows), pa.list_(pa.float64())), batch.column(1)], ["values", "label"])

    found = sample.select("text", F.col("label").cast("int")).mapInArrow(
        statistics, "values array<double>, label int").toPandas()
    labels = found["label"].to_numpy()
    if min((labels == 0).sum(), (labels == 1).sum()) < 2:
        return Undecided()
    return QuadraticDiscriminant(np.stack(found["values"].to_list()), labels)


def score_quality(docs: DataFrame, model: QuadraticDiscriminant | Undecided, text_col: str = "text",
                  score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``, the probability (0 to 1) that a document is good.

    NULL and empty texts are scored as texts without words.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(document_statistics([(text or "").encode() for text in texts])))

    return docs.withColumn(score_col, score(F.coalesce(F.col(text_col), F.lit(""))))


def learn_quality(docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE
                  ) -> QuadraticDiscriminant | Undecided:
    """Fit on labelled documents outside the held-out third (fold 1 of 3)."""
    return fit_quality_model(labelled_sample(
        docs, labels, "quality", fold(F.col("doc_id"), 3) != 1, sample_size))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the ``documents`` table by a model learned from ``labels.quality``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learn_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
