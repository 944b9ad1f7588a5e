"""Mix sources to target weights by Pareto order sampling.

Each source has a target number of words. A document first gets the whole copies that its source
needs of everything. For the remaining fraction, every document draws a random number ``u`` and is
ranked by its random odds ``u / (1 - u)`` divided by the odds of its inclusion; documents are taken
in that order until the source's target is met. The sample's size is thus fixed, not just expected.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.llm.words import word_count
from threadlens.session import work_dir

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEED = 17

#: Steps into which ranks are cut to find where a source's sample ends.
_STEPS = 1 << 14


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> dict[str | None, float]:
    """Words each source should give, for a mix as large as all sources together.

    Sources in code-point order, NULL last, take ``weights`` in turn. No target exceeds
    ``max_repeats`` times its source; what is over goes to the others by weight.
    """
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    targets, words = {}, float(sum(sizes.values()))
    while order:
        each = words / sum(weight[source] for source in order)
        over = [s for s in order if each * weight[s] > max_repeats * sizes[s]]
        if not over:
            return targets | {source: each * weight[source] for source in order}
        targets |= {source: float(max_repeats * sizes[source]) for source in over}
        words = max(0.0, words - sum(targets[source] for source in over))
        order = [source for source in order if source not in targets]
    return targets


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                max_repeats: int = MAX_REPEATS, seed: int = SEED, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Add to ``docs`` how often the mix takes each document.

    New columns (replacing any of the same name): size, the document's words; source_size and
    target, the words its source has and should give; copies, from 0 to ``max_repeats``; taken,
    size times copies. The same rows give the same mix on every run. Rows with equal ids are taken
    together. The driver holds one row for each source.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "document-sizes")
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + 0.5) / F.lit(2.0 ** 53)
    docs = docs.drop("size", "source_size", "target", "copies", "taken")
    sized = docs.withColumn("size", word_count(F.col(text_col)))
    sized.select(F.col(source_col).alias("source"), "size", draw.alias("draw")).write.parquet(path)
    sizes = spark.read.schema("source string, size long, draw double").parquet(path)

    totals = {row["source"]: row["words"] for row in sizes.groupBy("source").agg(
        F.sum("size").alias("words")).collect()}
    targets = source_targets(totals, weights, max_repeats)
    rows = []
    for source, words in totals.items():
        ratio = targets[source] / words if words else 0.0
        whole = math.floor(ratio)
        rows.append((source, words, targets[source], whole, ratio - whole,
                     targets[source] - whole * words))
    plan = spark.createDataFrame(rows, "_source string, source_size long, target double, "
                                       "_whole int, _inclusion double, _words double")

    # Odds are mapped back to 0..1, which keeps their order: 0 is taken first.
    odds = F.col("draw") / (1 - F.col("draw")) * (1 - F.col("_inclusion")) / F.col("_inclusion")
    place = F.when(F.col("_inclusion") > 0, odds / (1 + odds))
    placed = sizes.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(
        "_source", "_words", "size", place.alias("_place")).where("_place is not null").withColumn(
        "_step", F.floor(F.col("_place") * _STEPS))
    up_to = Window.partitionBy("_source").orderBy("_step").rowsBetween(Window.unboundedPreceding, 0)
    steps = placed.groupBy("_source", "_words", "_step").agg(F.sum("size").alias("_size")).withColumn(
        "_before", F.sum("_size").over(up_to) - F.col("_size"))
    last_steps = steps.where("_before < _words and _before + _size >= _words").select(
        F.col("_source").alias("_of"), F.col("_step").alias("_last_step"), "_before")
    # Only the documents of the step in which a source's sample ends are put in order.
    in_order = Window.partitionBy("_source").orderBy("_place").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    ends = placed.join(last_steps, F.col("_source").eqNullSafe(F.col("_of"))
                       & (F.col("_step") == F.col("_last_step"))).withColumn(
        "_nearer", F.col("_before") + F.sum("size").over(in_order) - F.col("size") / 2 <= F.col("_words")
    ).groupBy("_source").agg(F.coalesce(
        F.max(F.when(F.col("_nearer"), F.col("_place"))),
        F.min("_step") / _STEPS).alias("_end")).withColumnRenamed("_source", "_of")
    plan = plan.join(ends, F.col("_source").eqNullSafe(F.col("_of")), "left").drop("_of")

    copies = F.col("_whole") + F.when(place <= F.col("_end"), 1).otherwise(0)
    return (sized.withColumn("draw", draw)
            .join(plan, F.col(source_col).eqNullSafe(F.col("_source")))
            .withColumn("copies", copies).withColumn("taken", F.col("size") * F.col("copies"))
            .select(*docs.columns, "size", "source_size", "target", "copies", "taken"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document of the ``documents`` table the mix takes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
