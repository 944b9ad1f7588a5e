"""Streaming jobs on small arrival files built by the tests."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from handmade import FEED_SCHEMA
from threadlens.streaming import jobs

UTC = dt.timezone.utc
DAY0 = dt.datetime(2024, 3, 1, tzinfo=UTC)


def arrival_file(folder, name, rows):
    """One arrival file of feed records: (minutes after midnight, body) pairs, made up for the test."""
    recs = [{"community": "globalaffairs", "created_utc": (DAY0 + dt.timedelta(minutes=m)).timestamp(),
             "id": f"{name}-{i}", "link_id": "t3_x", "body": body, "score": 1,
             "received_at": DAY0 + dt.timedelta(minutes=m, seconds=30)}
            for i, (m, body) in enumerate(rows)]
    pq.write_table(pa.Table.from_pylist(recs, schema=FEED_SCHEMA), f"{folder}/{name}.parquet")


def hours(df):
    return sorted((int((r.hour_start.replace(tzinfo=UTC) - DAY0).total_seconds() // 3600), r.word, r["count"])
                  for r in df.collect())


def test_late_rows_are_dropped_and_closed_hours_emitted_once(spark, tmp_path):
    src, sink, ckpt = tmp_path / "feed", str(tmp_path / "sink"), str(tmp_path / "ckpt")
    src.mkdir()
    arrival_file(src, "a", [(10, "cat"), (20, "cat"), (120, "dog")])
    first = jobs.hourly_word_counts(spark, str(src), [], sink, ckpt, delay="10 minutes")
    assert hours(first) == [(0, "cat", 2)]
    arrival_file(src, "b", [(30, "cat"), (240, "owl")])
    second = jobs.hourly_word_counts(spark, str(src), [], sink, ckpt, delay="10 minutes")
    assert hours(second) == [(0, "cat", 2), (2, "dog", 1)]


def test_restart_resumes_without_counting_twice(spark, tmp_path):
    src, sink, ckpt = tmp_path / "feed", str(tmp_path / "sink"), str(tmp_path / "ckpt")
    src.mkdir()
    arrival_file(src, "a", [(5, "cat dog"), (70, "cat")])
    jobs.hourly_word_counts(spark, str(src), [], sink, ckpt, delay="1 hour")
    jobs.hourly_word_counts(spark, str(src), [], sink, ckpt, delay="1 hour")
    arrival_file(src, "b", [(300, "owl")])
    out = jobs.hourly_word_counts(spark, str(src), [], sink, ckpt, delay="1 hour")
    assert hours(out) == [(0, "cat", 1), (0, "dog", 1), (1, "cat", 1)]


def test_upsert_keeps_the_latest_version_and_replays_change_nothing(spark, tmp_path):
    table = str(tmp_path / "latest")
    first = DAY0 + dt.timedelta(minutes=1)
    schema = ("community string, created_utc double, id string, link_id string, body string, "
              "score bigint, received_at timestamp")
    t0 = DAY0.timestamp()
    batch1 = spark.createDataFrame([("GlobalAffairs", t0, "a", "t3_x", "first", 1, first),
                                    ("globalaffairs", t0, "b", "t3_x", "other", 2, first)], schema)
    later = first + dt.timedelta(hours=1)
    batch2 = spark.createDataFrame([("globalaffairs", t0, "a", "t3_x", "[deleted]", 3, later),
                                    ("globalaffairs", t0, "b", "t3_x", "stale", 0, DAY0)], schema)
    def stored():
        return sorted((r.id, r.body, r.community) for r in jobs.current_versions(spark, table).collect())

    jobs.merge_latest(batch1, 0, table, fold_every=2)
    jobs.merge_latest(batch2, 1, table, fold_every=2)
    once = stored()
    jobs.merge_latest(batch2, 1, table, fold_every=2)
    assert once == stored() == [("a", "[deleted]", "globalaffairs"), ("b", "other", "globalaffairs")]
    # A fold that stopped halfway: its base version lacks rows until the batch is replayed.
    spark.read.parquet(f"{table}/base/v=1").where("id = 'a'").write.parquet(str(tmp_path / "half"))
    spark.read.parquet(str(tmp_path / "half")).write.mode("overwrite").parquet(f"{table}/base/v=1")
    jobs.merge_latest(batch2, 1, table, fold_every=2)
    assert stored() == once


def test_top_nouns_per_closed_hour(spark, tmp_path):
    src = tmp_path / "feed"
    src.mkdir()
    arrival_file(src, "a", [(1, "taxes budget taxes"), (2, "big crisis"), (200, "owl")])
    lexicon = spark.createDataFrame([("big", "JJ")], "word string, tag string")
    out = jobs.hourly_top_nouns(spark, str(src), ["the"], lexicon, "globalaffairs",
                                str(tmp_path / "table"), str(tmp_path / "ckpt"), k=2,
                                delay="10 minutes")
    got = sorted((r.word, r["count"], r["rank"]) for r in out.collect())
    assert got == [("budget", 1, 2), ("taxes", 2, 1)]


def test_arrival_lag_counts_comments_however_late(spark, tmp_path):
    src = tmp_path / "feed"
    src.mkdir()
    arrival_file(src, "a", [(10, "cat"), (40 * 24 * 60, "dog")])
    late = {"community": "GlobalAffairs", "created_utc": DAY0.timestamp(), "id": "late", "link_id": "t3_x",
            "body": "owl", "score": 1, "received_at": DAY0 + dt.timedelta(days=30)}
    pq.write_table(pa.Table.from_pylist([late], schema=FEED_SCHEMA), f"{src}/b.parquet")
    lag = jobs.arrival_lag(spark, str(src), str(tmp_path / "sink"), str(tmp_path / "ckpt"))
    first = min(lag.collect(), key=lambda row: row["day"])
    assert (first["rows"], first["late_rows"], first["max_lag_seconds"]) == (2, 1, 30 * 86400.0)


def test_many_small_landing_files_are_counted_in_one_batch(spark, tmp_path):
    for i in range(25):
        folder = tmp_path / "landing" / "community=news" / f"file={i}"
        folder.mkdir(parents=True)
        (folder / "part.csv").write_text("time,comment_id,link_id,comment,score\r\n1,c,l,owl,1\r\n")
    out = jobs.incremental_landing_counts(spark, str(tmp_path / "landing"), [], str(tmp_path / "totals"),
                                          str(tmp_path / "state"))
    assert [tuple(row) for row in out.collect()] == [("news", "owl", 25)]
    assert len(list((tmp_path / "state" / "commits").glob("[0-9]*"))) == 1


def test_live_noun_counts_take_back_earlier_versions(spark, tmp_path):
    """Comments made up for the test: (arrival minute, id, community, creation minute, body)."""
    deliveries = [
        (1, "a", "GlobalAffairs", 0, "cat dog"), (2, "b", "globalaffairs", 0, "cat cat"), (2, "b", "globalaffairs", 0, "cat cat"),
        (3, "c", "other", 5, None), (70, "a", "globalaffairs", 0, "dog owl"), (71, "b", "Other", 65, "cat"),
        (72, "c", "other", 5, "dog"), (90, "c", "other", 5, "[deleted]"), (95, "d", "other", 65, "[removed]"),
        (2000, "e", "other", 3, "owl"), (80, "a", "globalaffairs", 0, "fox"), (4, "d", "other", 65, "late stale cat"),
    ]
    lexicon = spark.createDataFrame([("late", "RB"), ("stale", "JJ")], "word string, tag string")
    expected = [("globalaffairs", 0, "fox", 1), ("other", 0, "owl", 1), ("other", 1, "cat", 1)]

    def arrive(folder, name, rows):
        pq.write_table(pa.Table.from_pylist([
            {"community": community, "created_utc": (DAY0 + dt.timedelta(minutes=m)).timestamp(), "id": i,
             "link_id": "t3_x", "body": body, "score": 1, "received_at": DAY0 + dt.timedelta(minutes=at)}
            for at, i, community, m, body in rows], schema=FEED_SCHEMA), f"{folder}/{name}.parquet")

    def found(counts):
        return sorted((r.community, int((r.hour_start.replace(tzinfo=UTC) - DAY0).total_seconds() // 3600), r.word, r["count"])
                      for r in counts.collect())

    for cut in (1, 5, 12):
        source, table, checkpoint = tmp_path / f"feed{cut}", str(tmp_path / f"table{cut}"), str(tmp_path / f"state{cut}")
        source.mkdir()
        for start in range(0, len(deliveries), cut):
            arrive(source, f"part{start:02}", deliveries[start:start + cut])
            if cut == 5:  # each call goes on where the one before it stopped
                jobs.live_noun_counts(spark, str(source), [], lexicon, table, checkpoint, fold_every=2)
        assert found(jobs.live_noun_counts(spark, str(source), [], lexicon, table, checkpoint,
                                           files_per_trigger=4, fold_every=2)) == expected
        # The last batch is replayed if the stream stops before it is committed.
        last = max((tmp_path / f"state{cut}" / "commits").glob("[0-9]*"), key=lambda path: int(path.name))
        last.unlink()
        (last.parent / f".{last.name}.crc").unlink(missing_ok=True)
        assert found(jobs.live_noun_counts(spark, str(source), [], lexicon, table, checkpoint, fold_every=2)) == expected
        assert found(jobs.current_noun_counts(spark, table)) == expected
