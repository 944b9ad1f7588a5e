"""The physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from threadlens.operators.feed import in_window, newest_per_group
from threadlens.operators.ranking import top_k
from threadlens.plans import feed_reports
from threadlens.plans.common import current_comments
from threadlens.sources.tables import read_feed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lexicon_is_broadcast_and_stop_list_is_a_hash_set(spark, sf_small):
    text = plan(feed_reports.community_top_nouns(spark, sf_small))
    assert "BroadcastHashJoin" in text and "INSET" in text
    assert "WindowGroupLimit" in text


def test_time_window_reaches_the_parquet_scan(spark, sf_small):
    df = in_window(read_feed(spark, sf_small), "2024-03-20 00:00:00", 3600).select("id")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_utc), GreaterThan(created_utc" in text


def test_scan_reads_only_needed_columns(spark, sf_small):
    text = plan(current_comments(spark, sf_small, ["community", "body"]))
    assert "ReadSchema: struct<community:string,id:string,body:string,received_at:timestamp>" in text


def test_per_group_top_k_limits_before_the_shuffle(spark, sf_small):
    text = plan(feed_reports.hourly_top_words(spark, sf_small))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_caps_above_a_thousand_limit_before_the_shuffle(spark, sf_small):
    feed = read_feed(spark, sf_small)
    text = plan(newest_per_group(feed, 2000))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "TakeOrderedAndProject" in plan(top_k(feed, 2000, order=[F.col("created_utc"), F.col("id")]))
