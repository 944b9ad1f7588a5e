"""Publishing runs: a rerun replaces its own hour only."""

from __future__ import annotations

import datetime as dt

from threadlens.sources import publish


def test_rerun_without_rows_clears_its_hour(spark, tmp_path):
    path = str(tmp_path / "published")
    counts = spark.createDataFrame([("cat", 2), ("dog", 1)], "word string, count bigint")
    publish.publish_run(counts, path, "2024-03-20T12")
    publish.publish_run(counts, path, "2024-03-20T13")
    publish.publish_run(counts.limit(0), path, "2024-03-20T12")
    rows = publish.read_back(spark, path, "word string, count bigint, run_hour string").collect()
    assert {row["run_hour"] for row in rows} == {"2024-03-20T13"} and len(rows) == 2


def test_replaced_runs_clear_what_they_own_and_nothing_else(spark, tmp_path):
    path, schema = str(tmp_path / "runs"), "community string, run_hour string, as_of timestamp, word string"
    on_hour, later = dt.datetime(2024, 3, 20, 12), dt.datetime(2024, 3, 20, 12, 5)
    rows = [("a: b", "h1", on_hour, "cat"), ("a: b", "h1", later, "dog"), ("a: b", "h2", on_hour, "owl")]
    first = spark.createDataFrame(rows, schema)

    def rerun(results, runs):
        publish.replace_runs(results, runs.drop("word"), path, ["community", "run_hour"], ["as_of"])
        return sorted(row["word"] for row in publish.read_back(spark, path, schema).collect())

    assert rerun(first, first) == ["cat", "dog", "owl"]
    assert rerun(first.limit(0), first.where("word = 'cat'")) == ["dog", "owl"]
    assert rerun(first.limit(0), first.where("word = 'owl'")) == ["dog"]
