"""Toxicity: gradient-boosted trees over dense text features, with isotonic calibration.

Features are densities, not words: how many words stand in a lexicon of abuse, how close together
they lie, how near to a second-person pronoun, and how common capitals, punctuation and disguised
spellings are. The lexicon joins a short general list with the words that labelled toxic documents
use far more often than others.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.labelled import SAMPLE_SIZE, fold, labelled_sample
from threadlens.session import work_dir

#: General words of abuse, known without labels.
ABUSE = frozenset("""
    idiot idiots moron morons imbecile stupid dumb dumbass loser losers scum trash garbage pathetic
    worthless disgusting clown retard retarded asshole bastard bitch cunt dickhead fuck fucking
    fucker motherfucker shithead slut whore twat wanker filth vermin parasite subhuman
    idiota estupido imbecil idiote connard salope abruti arschloch dummkopf hurensohn
""".split())

#: Second-person pronouns of the languages in the corpus.
SECOND_PERSON = frozenset("""
    you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre
    tú ti tus usted ustedes vosotros
""".split())

#: Characters that stand for letters in disguised spellings.
DISGUISES = str.maketrans("0134578@$!", "oieastbasi")

NEAR = 8
CLOSE = 50
LEXICON_SIZE = 500
FEATURES = 12

_WORD = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"[^\W_]+(?:[0-9@$!*._-]+[^\W_]+)+")
_UPPER = bytes(range(65, 91))
_MARKS = bytes(set(range(33, 127)) - set(range(48, 58)) - set(range(65, 91)) - set(range(97, 123)))


def toxicity_features(text: str, lexicon: dict[str, float]) -> list[float]:
    """The ``FEATURES`` numbers of a text; all finite, also for an empty one.

    ``lexicon`` maps words of abuse to their weight.
    """
    lower = text.lower()
    words = _WORD.findall(lower)
    n, size = len(words) + 1, len(text) + 1
    raw = text.encode("utf-8", "replace")
    hits = [i for i, word in enumerate(words) if word in lexicon]
    disguised = 0
    for match in _DISGUISED.findall(lower):
        plain = match.translate(DISGUISES)
        disguised += "".join(filter(str.isalpha, plain)) in lexicon and match not in lexicon
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
    closest = most = 0
    for end, place in enumerate(hits):
        while place - hits[closest] >= CLOSE:
            closest += 1
        most = max(most, end - closest + 1)
    weight = sum(lexicon[words[i]] for i in hits)
    return [len(hits) / n, np.log1p(len(hits)), float(len({words[i] for i in hits})), weight / n,
            np.log1p(weight), float(most), near / n, float(near > 0),
            (len(raw) - len(raw.translate(None, _UPPER))) / size,
            (len(raw) - len(raw.translate(None, _MARKS))) / size, disguised / n, np.log(n)]


def learn_lexicon(sample: DataFrame, size: int = LEXICON_SIZE) -> dict[str, float]:
    """Words of abuse with weights, from a bounded sample with the columns ``text`` and ``label``.

    A learned word occurs in at least five toxic documents and one in a hundred, and at least ten
    times as often as in others.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1))
    counts = sample.groupBy("label").count().collect()
    totals = {row["label"]: row["count"] for row in counts}
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    in_toxic = F.count_if(F.col("label") == 1)
    ratio = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("other") + 0.5) / (other + 1))
    learned = (sample.select("label", F.explode(words).alias("word")).groupBy("word")
               .agg(in_toxic.alias("toxic"), (F.count("*") - in_toxic).alias("other"))
               .where(F.col("toxic") >= max(5, toxic / 100)).withColumn("weight", ratio)
               .where(F.col("weight") >= float(np.log(10)))
               .orderBy(F.desc("weight"), "word").limit(size))
    return dict.fromkeys(ABUSE, 1.0) | {row["word"]: row["weight"] for row in learned.collect()}


def with_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``docs`` without its column ``text``, with a vector column ``features`` instead."""
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: toxicity_features(text or "", lexicon))

    return docs.withColumn("features", array_to_vector(features(F.coalesce("text", F.lit(""))))
                           ).drop("text")


class ToxicityModel:
    """A lexicon, boosted trees over its features, and the calibration of their output."""

    def __init__(self, lexicon: dict[str, float], trees: Model, calibration: Model):
        self.lexicon, self.trees, self.calibration = lexicon, trees, calibration

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``score`` (0 to 1) in place of ``text``. NULL counts as an empty text."""
        return _calibrated(self.calibration, _margins(self.trees, with_features(docs, self.lexicon)))


class NothingKnown:
    """Stands in where there are too few labels to learn from: no document is called toxic."""

    def score(self, docs: DataFrame) -> DataFrame:
        return docs.withColumn("score", F.lit(0.0)).drop("text")


def _margins(trees: Model, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("margin", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction")


def _calibrated(calibration: Model, rows: DataFrame) -> DataFrame:
    # A hundredth of the margin keeps the order of documents on the same calibrated step.
    return calibration.transform(rows).withColumn(
        "score", 0.99 * F.col("calibrated") + 0.01 * F.col("margin")).drop("calibrated", "margin")


def fit_toxicity_model(sample: DataFrame) -> ToxicityModel | NothingKnown:
    """Fit on a bounded sample with the columns ``text`` and ``label`` (1: toxic).

    Four fifths of the sample grow the trees, the last fifth calibrates them. Unless both parts hold
    documents of both labels, nothing can be told and all documents score 0.
    """
    spark = sample.sparkSession
    lexicon = learn_lexicon(sample)
    path = work_dir(spark, "toxicity-features")
    part = F.pmod(F.xxhash64("text"), F.lit(5))
    with_features(sample.withColumn("part", part), lexicon).write.parquet(path)
    rows = spark.read.parquet(path)
    if rows.select("label", F.col("part") > 0).distinct().count() < 4:
        return NothingKnown()
    trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, seed=1, minInstancesPerNode=5).fit(
        rows.where("part > 0"))
    calibration = IsotonicRegression(featuresCol="margin", predictionCol="calibrated").fit(
        _margins(trees, rows.where("part = 0")).withColumn("label", F.col("label").cast("double")))
    return ToxicityModel(lexicon, trees, calibration)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the ``documents`` table by a model learned from ``labels.toxic``, one fold held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit_toxicity_model(labelled_sample(
        docs, labels, "toxic", fold(F.col("doc_id"), 5) != 0, SAMPLE_SIZE))
    return model.score(docs).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
