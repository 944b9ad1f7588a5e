"""Golden cases for the column-level text and time expressions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from threadlens.functions import text as tx
from threadlens.functions.time import hour_label, plain_decimal


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("value,expected", [
    ("end.\nNext", "end.Next"),
    ("&#x200B;\n\nhi", ";hi"),
    ("&#x2\n00B", ""),
    ("a\rb", "a\rb"),
    (None, None),
])
def test_sanitize(spark, value, expected):
    assert one(spark, tx.sanitize, value) == expected


def test_sanitize_keeps_words_apart_on_request(spark):
    assert one(spark, lambda c: tx.sanitize(c, " "), "end.\nNext") == "end. Next"


def test_strip_punctuation(spark):
    assert one(spark, tx.strip_punctuation, "don't e-mail it’s") == "dont email it’s"

    def curly(c):
        return tx.strip_punctuation(c, tx.CURLY_APOSTROPHE)

    assert one(spark, curly, "it’s “ok”!") == "its “ok”"


@pytest.mark.parametrize("value,expected", [
    (" A  b ", ["", "a", "", "b"]),
    ("", [""]),
    (" ", []),
    ("\t\r\n", []),
    ("x y z", ["x y", "z"]),
])
def test_whitespace_tokens(spark, value, expected):
    assert one(spark, tx.whitespace_tokens, value) == expected


@pytest.mark.parametrize("value,expected", [
    (" we cannot  “win” ", ["we", "can", "not", "“", "win", "”"]),
    ("gonna wanna x​y", ["gon", "na", "wan", "na", "x​y"]),
    ("«cannot»", ["«", "can", "not", "»"]),
    ("It’s e-mail, ok?", ["its", "email", "ok"]),
    ("", []),
])
def test_noun_job_tokens(spark, value, expected):
    assert one(spark, tx.noun_job_tokens, value) == expected


def test_ascii_words_drop_empty_pieces(spark):
    assert one(spark, tx.ascii_words, "  The CAT,\tthe\r\ncat! ") == ["the", "cat", "the", "cat"]


def test_unicode_lower_case(spark):
    # İ gains a combining dot; a final capital sigma becomes ς.
    assert one(spark, tx.lower_text, "İSTANBUL ΟΔΟΣ ΣΑΣ") == "i̇stanbul οδος σας"


def test_remove_words_keeps_order_repeats_and_empty_tokens(spark):
    df = spark.createDataFrame([(["The", "cat", "", "dont", "cat"],)], "t array<string>")
    out = df.select(tx.remove_words("t", ["the", "a"]).alias("r")).first().r
    assert out == ["cat", "", "dont", "cat"]


def test_join_and_split_tokens(spark):
    df = spark.createDataFrame([([],), (["a", "b"],)], "t array<string>")
    rows = df.select(tx.join_tokens("t").alias("p"), tx.split_tokens(tx.join_tokens("t")).alias("u"))
    assert [(r.p, r.u) for r in rows.collect()] == [("", [""]), ("a,b", ["a", "b"])]


@pytest.mark.parametrize("value,expected", [(1704067200.0, "1704067200.0"),
                                            (1709251200.5, "1709251200.5"), (None, None)])
def test_plain_decimal(spark, value, expected):
    assert one(spark, plain_decimal, value, "double") == expected


def test_hour_label_is_utc(spark):
    assert one(spark, hour_label, 1710936000.0, "double") == "2024-03-20T12"
