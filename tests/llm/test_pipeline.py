"""The corpus pipeline from end to end on small tables, and classifiers without labels."""

from __future__ import annotations

import random

import pytest
from threadlens.llm import quality, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
SHARED = "this line stands in many documents"


def prose(seed: int, lines: int = 12) -> list[str]:
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefghijklmnoprstuvw", k=draw.randint(3, 9)))
    return [" ".join(word() for _ in range(draw.randint(6, 12))) for _ in range(lines)]


def junk(seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("0123456789#$%&*!", k=draw.randint(2, 20))) for _ in range(draw.randint(20, 90)))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made up for the test: 60 documents of prose, 30 of junk, copies with one word changed, odd rows."""
    texts = {i: "\n".join([*prose(i), SHARED]) for i in range(60)}
    texts |= {100 + i: junk(i) for i in range(30)}
    texts |= {200 + i: texts[i].replace(texts[i].split()[30], "changed", 1) for i in range(5)}
    rows = [(i, text, "en", "web" if i % 3 else "books", len(text)) for i, text in texts.items()]
    labels = [(i, int(not 100 <= i < 200), 0) for i in texts]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{path}/labels.parquet")
    return path


def test_without_labels_nothing_is_rejected(spark, tmp_path):
    spark.createDataFrame([(1, "some text", "en", None, 9), (2, None, None, None, None)], DOCS).write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0, 1)], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    found = lambda job: sorted((r.doc_id, r.score, r.predicted) for r in job(spark, str(tmp_path)).collect())
    assert found(quality.document_quality) == [(1, 0.5, 1), (2, 0.5, 1)]
    assert found(toxicity.document_toxicity) == [(1, 0.0, 0), (2, 0.0, 0)]
