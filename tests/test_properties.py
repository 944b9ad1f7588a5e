"""Properties: agreement with Spark ML's text transformers, round trips, partition independence."""

from __future__ import annotations

import string
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from threadlens.functions import text as tx
from threadlens.operators.words import count_words, word_occurrences
from threadlens.sources.tables import read_feed


def test_whitespace_tokens_agree_with_spark_ml_tokenizer(spark, sf_small):
    bodies = read_feed(spark, sf_small).where("body IS NOT NULL").select("id", "body")
    ml = Tokenizer(inputCol="body", outputCol="ml").transform(bodies)
    mine = ml.withColumn("ours", tx.whitespace_tokens("body"))
    assert mine.where(~F.expr("ml <=> ours")).count() == 0


def test_remove_words_agrees_with_stop_words_remover(spark, sf_small):
    bodies = read_feed(spark, sf_small).where("body IS NOT NULL").select(
        tx.whitespace_tokens("body").alias("tokens"))
    stops = StopWordsRemover.loadDefaultStopWords("english")
    ml = StopWordsRemover(inputCol="tokens", outputCol="ml", stopWords=stops).transform(bodies)
    mine = ml.withColumn("ours", tx.remove_words("tokens", stops))
    assert mine.where(~F.expr("ml <=> ours")).count() == 0


def test_counts_add_up_and_do_not_depend_on_partitioning(spark, sf_small):
    feed = read_feed(spark, sf_small).where("body IS NOT NULL")
    words = word_occurrences(feed, [], "body", ["community"])
    total = words.count()
    a = {tuple(r) for r in count_words(words, ["community"]).collect()}
    b = {tuple(r) for r in count_words(word_occurrences(feed.repartition(13), [], "body", ["community"]),
                                       ["community"]).collect()}
    assert a == b and sum(r[2] for r in a) == total


# Text made up for the test: printable characters, quotes, commas and line breaks.
TEXT = st.text(alphabet=st.sampled_from(list(string.printable) + ["’", "“", "é", "\r", "\n", '"']),
               min_size=1, max_size=40)
