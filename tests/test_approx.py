"""Approximate reports keep their stated error bounds against exact answers."""

from __future__ import annotations



import pytest

from threadlens.plans import approx_reports, feed_reports


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_top_words_estimates_bound_the_true_counts(spark, folder):
    exact = {r.word: r["count"] for r in feed_reports.rank_words(spark, folder).collect()}
    n = sum(exact.values())
    hundredth = sorted(exact.values(), reverse=True)[99]
    approx = {r.word: r.estimate for r in approx_reports.approx_top_words(spark, folder).collect()}
    assert len(approx) == 100
    for word, estimate in approx.items():
        assert exact[word] <= estimate <= exact[word] + 0.001 * n
    must = [w for w, c in exact.items() if c > hundredth + 0.002 * n]
    assert set(must) <= set(approx)


def test_distinct_words_per_hour_within_error(spark, folder):
    exact = {(r.community, r.hour_start): r.distinct_words
             for r in feed_reports.vocabulary_per_hour(spark, folder).collect() if r.distinct_words}
    approx = {(r.community, r.hour_start): r.estimate
              for r in approx_reports.approx_distinct_words_hourly(spark, folder).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(abs(approx[k] - v) <= 0.15 * v for k, v in exact.items() if v >= 100)
    assert all(abs(approx[k] - v) <= 3 for k, v in exact.items() if v < 100)


def test_length_quantiles_within_one_percent_of_rank(spark, folder):
    import pandas as pd
    feed = pd.read_parquet(f"{folder}/comment_feed.parquet")
    latest = feed.sort_values("received_at").groupby("id").tail(1)
    alive = latest[latest.body.notna() & ~latest.body.isin(["[deleted]", "[removed]"])]
    lengths = {}
    for community, body in zip(alive.community.str.lower(), alive.body):
        lengths.setdefault(community, []).append(len(body))
    for r in approx_reports.approx_comment_length_quantiles(spark, folder).collect():
        values = sorted(lengths[r.community])
        n = len(values)
        assert r.comments == n
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            below = sum(v < got for v in values)
            at_most = sum(v <= got for v in values)
            target = q * n
            assert below - 0.01 * n <= target <= at_most + 0.01 * n

