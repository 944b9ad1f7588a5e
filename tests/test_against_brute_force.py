"""Every feed report against a plain-Python version of its rules, on real and odd tables."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

import brute
from threadlens.plans import feed_records, feed_reports, text_views

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


class Data:
    def __init__(self, folder: str):
        feed = pd.read_parquet(f"{folder}/comment_feed.parquet")
        feed = feed.astype(object).where(feed.notna(), None)
        self.feed = feed.to_dict("records")
        stops = pd.read_parquet(f"{folder}/stop_words.parquet")
        self.extended = set(stops[stops.list_name == "extended"].word)
        self.basic = set(stops[stops.list_name == "basic"].word)
        self.lexicon = dict(pd.read_parquet(f"{folder}/lexicon.parquet")[["word", "tag"]].values)
        self.current = brute.alive(brute.latest(self.feed))
        self.delivered = {}
        for r in self.feed:
            if r["body"] is not None:
                self.delivered[(r["id"], r["received_at"])] = r["body"]

    def community(self, r):
        return r["community"].translate(ASCII_LOWER)

    def words(self, body):
        return [w for w in brute.words(body) if w not in self.extended]

    def nouns(self, body):
        return brute.nouns(body, self.extended, self.lexicon)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, Data(folder)


def hour(t):
    return int(t // 3600) * 3600


def day(t):
    return dt.date(1970, 1, 1) + dt.timedelta(days=int(t // 86400))


def ranked(groups, k):
    return sorted((g, w, c, r) for g, ctr in groups.items() for (w, c, r) in brute.top(ctr, k))


def test_word_counts(spark, case):
    folder, d = case
    c = Counter((d.community(r), w) for r in d.current for w in d.words(r["body"]))
    got = sorted((r.community, r.word, r["count"]) for r in feed_reports.word_counts(spark, folder).collect())
    assert got == sorted((k[0], k[1], v) for k, v in c.items())


def test_rank_words(spark, case):
    folder, d = case
    c = Counter(w for r in d.current for w in d.words(r["body"]))
    got = sorted((r.word, r["count"], r["rank"]) for r in feed_reports.rank_words(spark, folder).collect())
    assert got == sorted(brute.top(c, None))


def test_hourly_top_words(spark, case):
    folder, d = case
    g = defaultdict(Counter)
    for r in d.current:
        for w in d.words(r["body"]):
            g[(d.community(r), hour(r["created_utc"]))][w] += 1
    got = sorted(((r.community, int(r.hour_start.timestamp())), r.word, r["count"], r["rank"])
                 for r in feed_reports.hourly_top_words(spark, folder).collect())
    assert got == ranked(g, 10)


@pytest.mark.parametrize("report,key,k", [
    ("community_top_nouns", lambda d, r: d.community(r), 100),
    ("daily_top_nouns", lambda d, r: (d.community(r), day(r["created_utc"])), 20),
    ("thread_top_nouns", lambda d, r: r["link_id"], 10),
    ("noun_counts_by_score_band", lambda d, r: ("negative" if r["score"] < 0 else "low" if r["score"] < 10
                                                else "mid" if r["score"] < 100 else "high"), 20),
])
def test_grouped_top_nouns(spark, case, report, key, k):
    folder, d = case
    g = defaultdict(Counter)
    for r in d.current:
        for w in d.nouns(r["body"]):
            g[key(d, r)][w] += 1
    cols = {"community_top_nouns": ["community"], "daily_top_nouns": ["community", "day"],
            "thread_top_nouns": ["link_id"], "noun_counts_by_score_band": ["band"]}[report]
    rows = getattr(feed_reports, report)(spark, folder).collect()
    got = sorted(((r[cols[0]] if len(cols) == 1 else tuple(r[c] for c in cols)), r.word, r["count"], r["rank"])
                 for r in rows)
    assert got == ranked(g, k)


def test_hourly_top_nouns_of_hot_community(spark, case):
    folder, d = case
    g = defaultdict(Counter)
    for r in d.current:
        if d.community(r) == "globalaffairs":
            for w in d.nouns(r["body"]):
                g[hour(r["created_utc"])][w] += 1
    got = sorted((int(r.hour_start.timestamp()), r.word, r["count"], r["rank"])
                 for r in feed_reports.hourly_top_nouns(spark, folder).collect())
    assert got == ranked(g, 100)


def test_trending_nouns(spark, case):
    folder, d = case
    daily = defaultdict(Counter)
    for r in d.current:
        if d.community(r) == "globalaffairs":
            for w in d.nouns(r["body"]):
                daily[day(r["created_utc"])][w] += 1
    exp = []
    if daily:
        first = min(daily)
        for dy, ctr in daily.items():
            if dy == first:
                continue
            prev = daily.get(dy - dt.timedelta(days=1), Counter())
            rises = [(w, c, prev.get(w, 0), c - prev.get(w, 0)) for w, c in ctr.items()
                     if c - prev.get(w, 0) > 0]
            rises.sort(key=lambda x: (-x[3], x[0].encode()))
            exp += [(dy, w, t, y, ri, i + 1) for i, (w, t, y, ri) in enumerate(rises[:10])]
    got = [(r.day, r.word, r.today, r.yesterday, r.rise, r["rank"])
           for r in feed_reports.trending_nouns(spark, folder).collect()]
    assert sorted(got) == sorted(exp)


def test_word_share_and_vocabulary(spark, case):
    folder, d = case
    per = defaultdict(Counter)
    hours = defaultdict(lambda: [0, Counter()])
    for r in d.current:
        ws = d.words(r["body"])
        per[d.community(r)].update(ws)
        h = hours[(d.community(r), hour(r["created_utc"]))]
        h[0] += 1
        h[1].update(ws)
    exp = sorted((cm, w, c, c / sum(ctr.values())) for cm, ctr in per.items()
                 for (w, c, _) in brute.top(ctr, 50))
    got = sorted((r.community, r.word, r["count"], r.share)
                 for r in feed_reports.word_share_per_community(spark, folder).collect())
    assert [g[:3] for g in got] == [e[:3] for e in exp]
    assert all(abs(g[3] - e[3]) < 1e-12 for g, e in zip(got, exp))
    got = sorted((r.community, int(r.hour_start.timestamp()), r.comments, r.words, r.distinct_words)
                 for r in feed_reports.vocabulary_per_hour(spark, folder).collect())
    assert got == sorted((k[0], k[1], v[0], sum(v[1].values()), len(v[1])) for k, v in hours.items())


def test_new_words_per_day(spark, case):
    folder, d = case
    daily = defaultdict(lambda: defaultdict(Counter))
    for r in d.current:
        for w in d.words(r["body"]):
            daily[d.community(r)][day(r["created_utc"])][w] += 1
    exp = []
    for cm, days in daily.items():
        start, seen = min(days), set()
        for dy in sorted(days):
            for w, c in days[dy].items():
                if w not in seen:
                    seen.add(w)
                    if dy != start:
                        exp.append((cm, dy, w, c))
    got = sorted((r.community, r.day, r.word, r["count"])
                 for r in feed_reports.new_words_per_day(spark, folder).collect())
    assert got == sorted(exp)


def test_length_stats_and_activity(spark, case):
    folder, d = case
    stats = defaultdict(list)
    for r in d.current:
        stats[d.community(r)].append(len(r["body"]))
    got = {r.community: (r.comments, r.mean_length, r.max_length, r.long_comments)
           for r in feed_reports.comment_length_stats(spark, folder).collect()}
    assert set(got) == set(stats)
    for cm, ls in stats.items():
        n, mean, mx, long_ = got[cm]
        assert (n, mx, long_) == (len(ls), max(ls), sum(x > 10_000 for x in ls))
        assert abs(mean - sum(ls) / len(ls)) < 1e-9
    act = defaultdict(lambda: [0, set(), 0, 0])
    for r in brute.latest(d.feed):
        a = act[(d.community(r), hour(r["created_utc"]))]
        a[0] += 1
        a[1].add(r["link_id"])
        a[2] += r["score"]
        a[3] += r["body"] in brute.TOMBSTONES
    got = sorted((r.community, int(r.hour_start.timestamp()), r.comments, r.threads, r.total_score, r.deleted)
                 for r in feed_reports.community_activity_hourly(spark, folder).collect())
    assert got == sorted((k[0], k[1], v[0], len(v[1]), v[2], v[3]) for k, v in act.items())


def test_per_comment_views(spark, case):
    folder, d = case
    views = {
        "word_tokenize": lambda b: brute.treebank(b),
        "whitespace_tokenize": lambda b: brute.ml_tokenize(b),
        "remove_stop_words": lambda b: [t for t in brute.ml_tokenize(b) if t.lower() not in d.extended],
        "remove_stop_words_custom": lambda b: [t for t in brute.treebank(b) if t.lower() not in d.basic],
        "extract_nouns_per_comment": lambda b: d.nouns(b),
        "lowercase_comments": lambda b: b.lower(),
        "strip_punctuation": lambda b: b.lower().translate(str.maketrans("", "", brute.PUNCT)),
        "strip_punctuation_curly": lambda b: b.lower().translate(
            str.maketrans("", "", brute.PUNCT + brute.CURLY)),
    }
    column = {"extract_nouns_per_comment": "nouns", "lowercase_comments": "lower",
              "strip_punctuation": "clean", "strip_punctuation_curly": "clean"}
    for name, rule in views.items():
        rows = getattr(text_views, name)(spark, folder).collect()
        got = {(r.id, r.received_at.timestamp()): r[column.get(name, "tokens")] for r in rows}
        exp = {(k[0], k[1].timestamp()): rule(b) for k, b in d.delivered.items()}
        assert got == exp, name


def test_tagged_tokens(spark, case):
    folder, d = case
    exp = []
    for (i, _), b in d.delivered.items():
        toks = [t for t in brute.treebank(b) if t.lower() not in d.extended]
        exp += [(i, p, t, brute.tag(t, d.lexicon)) for p, t in enumerate(toks)]
    got = sorted((r.id, r.pos, r.word, r.tag) for r in text_views.pos_tag_tokens(spark, folder).collect())
    assert got == sorted(exp)
    nouns = sorted((r.id, r.pos, r.word, r.tag) for r in text_views.noun_tokens(spark, folder).collect())
    assert nouns == sorted(e for e in exp if e[3] in brute.NOUNS)


def test_join_split_tokens(spark, case):
    folder, d = case
    bodies = {(k[0], k[1].timestamp()): b for k, b in d.delivered.items()}
    rows = text_views.join_split_tokens(spark, folder).collect()
    assert len(rows) == len(bodies)
    for r in rows:
        body = bodies[(r.id, r.received_at.timestamp())]
        words = [t for t in brute.ml_tokenize(body) if t.lower() not in d.extended]
        assert r.packed == ",".join(words)
        assert r.unpacked == ",".join(words).split(",")


def test_newest_comments_per_community(spark, case):
    folder, d = case
    groups = defaultdict(list)
    for r in brute.latest(d.feed):
        groups[d.community(r)].append(r)
    exp = []
    for cm, rs in groups.items():
        rs = sorted(rs, key=lambda r: r["id"].encode(), reverse=True)
        rs = sorted(rs, key=lambda r: r["created_utc"], reverse=True)
        exp += [(cm, r["id"], r["created_utc"], i + 1) for i, r in enumerate(rs[:1000])]
    got = sorted((r.community, r.id, r.created_utc, r["rank"])
                 for r in feed_records.newest_comments_per_community(spark, folder).collect())
    assert got == sorted(exp)


def test_quarantine_reasons(spark, case):
    folder, d = case

    def reason(r):
        b = r["body"]
        if b is None:
            return "null_body"
        if brute.UNICODE_WS.sub("", b) == "":
            return "blank_body"
        if not re.fullmatch(r"t3_[0-9a-z]+", r["link_id"]):
            return "bad_link_id"
        if r["community"] != r["community"].lower():
            return "odd_community_case"
        if r["created_utc"] > r["received_at"].timestamp():
            return "future_time"
        return None
    exp = sorted((r["id"], r["received_at"].timestamp(), reason(r)) for r in d.feed if reason(r))
    got = sorted((r.id, r.received_at.timestamp(), r.reason)
                 for r in feed_records.feed_validation_quarantine(spark, folder).collect())
    assert got == exp
