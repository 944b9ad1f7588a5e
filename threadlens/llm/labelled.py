"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a classifier is fitted on at most.
SAMPLE_SIZE = 20_000


def fold(doc_id: Column, folds: int) -> Column:
    """The fold, 0 to ``folds - 1``, in which a document falls by the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column,
                    size: int = SAMPLE_SIZE) -> DataFrame:
    """Texts and labels (columns ``text``, ``label``) of at most ``size`` labelled documents.

    ``usable`` says which rows of ``labels`` may be learned from. The sample is picked by a hash
    of the id, so it is the same on each run. It is small enough to be sent to every task, which
    spares shuffling the texts. Ids with several labels count once, with the largest.
    """
    chosen = (labels.where(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(chosen), "doc_id").select("text", "label")
