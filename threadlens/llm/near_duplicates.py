"""MinHash near-dedup with an LSH forest.

Two documents are linked if their sets of word shingles have a Jaccard similarity of at least 0.8.

* Documents with equal sets form a class at once; only its smallest id goes on.
* Each class gets a signature of 128 MinHash values. The forest sorts all signatures in 32 orders,
  each starting at another value. In such an order, documents that agree on the longest prefix are
  neighbours, and a region is a run that agrees on the first four values. In a sparse region all
  documents are compared, in a crowded one those next to each other, which agree to a greater depth.
* Neighbours whose signatures promise enough similarity are confirmed on their full sets, each
  document with its most similar neighbour of smaller id. That joins nearly all copies cheaply.
* Signatures and neighbours can miss a link, so an exact search completes the groups. All shingles
  have one order, rare ones first. Two sets that are similar enough share their first common
  shingles within a short prefix of each, so only documents that share some there are compared.
* Thousands of edited copies of one text share such shingles, yet may be similar to the original
  only. So each document is first compared with the most central one that it shares shingles with,
  and the exact search leaves out pairs that are in one group by then.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.llm.components import connected_components
from threadlens.llm.words import hash_words, mix, split_words, text_bytes
from threadlens.llm.workspace import Workspace

SHINGLE_WORDS = 5
PERCENT = 80

VALUES = 128
ORDERS = 32

#: Common shingles that two similar documents must have in their prefixes.
COMMON = 3

#: Documents whose shingles are counted to tell rare from frequent ones, and the least count that matters.
_COUNTED_DOCUMENTS = 10_000
_FREQUENT = 4

#: How far below the threshold an estimate from 128 values may lie: four standard deviations.
_MARGIN = 4 * (0.8 * 0.2 / VALUES) ** 0.5

_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, VALUES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``words``-word shingles of a text.

    A-Z are lower-cased. A shorter text is one shingle; a text without words has none.
    """
    hashes = hash_words(split_words(text.lower()))  # bytes.lower() changes A-Z only
    if len(hashes) < words:
        hashes, words = hashes[:, None], max(1, len(hashes))
        hashes = hashes.ravel()
    n = max(0, len(hashes) - words + 1)
    shingles = np.full(n, words, np.uint64)
    for i in range(words):
        shingles = mix(shingles + hashes[i:i + n])
    return np.unique(shingles)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``VALUES`` 16-bit MinHash values for each set, which must not be empty."""
    rows = np.empty((len(sets), VALUES), np.uint16)
    if sets:
        hashes, starts = np.concatenate(sets), np.cumsum([0] + [len(own) for own in sets[:-1]])
        for i, factor in enumerate(_FACTORS):
            # The top bits of a product with an odd number order the set at random.
            lowest = np.minimum.reduceat(hashes * factor ^ (hashes * factor >> np.uint64(31)), starts)
            rows[:, i] = mix(lowest).astype(np.uint16)
    return rows


def _frequent_shingles(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of shingles that are frequent in a sample of ``docs``, and their counts.

    They only order the shingles. The exact search is right with any order, and fast with this one.
    """
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in text_bytes(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(shingle_set(text, words).view(np.int64))], ["shingle"])

    one_in = max(1, docs.count() // _COUNTED_DOCUMENTS)
    counts = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0).select("text").mapInArrow(
        shingles, "shingle long").groupBy("shingle").count().where(F.col("count") >= _FREQUENT).toArrow()
    hashes = counts.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], counts.column("count").to_numpy()[order]


def prefix(own: np.ndarray, frequent: tuple[np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """The first shingles of a sorted set, rare ones first.

    Of two sets that reach the similarity, both prefixes hold the first ``COMMON`` common shingles.
    """
    length = len(own) + percent * len(own) // -100 + COMMON
    hashes, counts = frequent
    if not len(hashes):
        return own[:length]
    places = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
    return own[np.argsort(np.where(hashes[places] == own, counts[places], 0), kind="stable")[:length]]


def _sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit hash (a, b) of the set, its signature and its prefix."""
    frequent = _frequent_shingles(docs, words)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                sets = [shingle_set(text, words) for text in text_bytes(batch.column(1))]
                full = [own for own in sets if len(own)]
                rows = iter(signatures(full))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array([len(own) for own in sets], pa.int64()),
                    pa.array([int(own.sum().view(np.int64)) if len(own) else None for own in sets], pa.int64()),
                    pa.array([int(mix(own).sum().view(np.int64)) if len(own) else None for own in sets], pa.int64()),
                    pa.array([next(rows).tobytes() if len(own) else None for own in sets], pa.binary()),
                    pa.array([prefix(own, frequent, percent).tobytes() for own in sets], pa.binary())],
                    ["doc_id", "n_shingles", "a", "b", "signature", "prefix"])

    return docs.mapInArrow(
        sketch, "doc_id long, n_shingles long, a long, b long, signature binary, prefix binary")


def _forest_neighbours(classes: DataFrame) -> DataFrame:
    """Distinct pairs (x < y) of documents next to each other in any order."""
    def orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            rows = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, VALUES)
            # Four values make one number, most significant first, so numbers sort like prefixes.
            numbers = rows.astype(">u2").view(">i8").astype(np.int64)
            for order in range(ORDERS):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), order, np.int32)), pa.array(numbers[:, order]),
                     pa.array(numbers[:, (order + 1) % ORDERS]), ids],
                    ["order", "region", "deeper", "id"])

    placed = classes.select("id", "signature").mapInArrow(
        orders, "order int, region long, deeper long, id long")
    line = Window.partitionBy("order", "region").orderBy("deeper", "id")
    return placed.select("id", F.lag("id").over(line).alias("other")).where("id != other").select(
        F.least("id", "other").alias("x"), F.greatest("id", "other").alias("y")).distinct()


def _with_both(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """``pairs`` with the column ``value`` of ``values`` for each side, as of_x and of_y."""
    return pairs.join(values.select(F.col("id").alias("x"), F.col("value").alias("of_x")), "x").join(
        values.select(F.col("id").alias("y"), F.col("value").alias("of_y")), "y")


def _promising(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs whose signatures agree enough, with the share of equal values."""
    least = percent / 100 - _MARGIN

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, VALUES)
                    for column in batch.columns[2:])
            equal = (x == y).mean(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(equal)], ["x", "y", "equal"]
            ).filter(pa.array(equal >= least))

    return _with_both(pairs, classes.withColumnRenamed("signature", "value")).select(
        "x", "y", "of_x", "of_y").mapInArrow(compare, "x long, y long, equal double")


def _shared_shingles(classes: DataFrame) -> DataFrame:
    """Prefix shingles that several documents have: shingle, id, n_shingles, position, documents."""
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                ids, sizes, prefixes = whole.slice(start, 500).columns
                prefixes = [np.frombuffer(own, np.int64) for own in prefixes.to_pylist()]
                lengths = [len(own) for own in prefixes]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(prefixes)), pa.array(np.repeat(ids.to_numpy(), lengths)),
                     pa.array(np.repeat(sizes.to_numpy(), lengths)),
                     pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in lengths]))],
                    ["shingle", "id", "n_shingles", "position"])

    places = classes.select("id", "n_shingles", "prefix").mapInArrow(
        explode, "shingle long, id long, n_shingles long, position int")
    shared = places.groupBy("shingle").agg(F.count("*").alias("documents")).where("documents > 1")
    return places.join(shared, "shingle")


def _sharing(some: DataFrame, others: DataFrame, condition: Column, percent: int) -> DataFrame:
    """Pairs (x, y) from two tables of prefix shingles that may reach the similarity, with ``common``.

    No pair that reaches it is left out: the sizes allow it, and each of the first common shingles
    leaves enough shingles behind it for the rest of the overlap.
    """
    some, others = some.alias("some"), others.alias("others")
    sizes = F.col("some.n_shingles"), F.col("others.n_shingles")
    early = [(F.col(f"{side}.position") - F.col(f"{side}.n_shingles") - (COMMON - 1)) * (100 + percent)
             + percent * (sizes[0] + sizes[1]) <= 0 for side in ("some", "others")]
    needed = F.least(F.lit(COMMON), F.ceil(F.greatest(*sizes) * percent / 100))
    return some.join(others, (F.col("some.shingle") == F.col("others.shingle")) & condition & early[0] & early[1]
                     & (100 * F.least(*sizes) >= percent * F.greatest(*sizes))).groupBy(
        F.col("some.id").alias("x"), F.col("others.id").alias("y")).agg(
        F.count("*").alias("common"), F.min(needed).alias("needed")).where("common >= needed").drop("needed")


def _central_partners(shared: DataFrame, percent: int) -> DataFrame:
    """Each document with the one, of the most central for its shingles, that it shares most with.

    A document is central if many others have the shingles of its prefix, as the original of many
    edited copies is.
    """
    central = shared.groupBy("id").agg((F.sum("documents") / F.max("n_shingles")).alias("centrality"))
    centres = shared.join(central, "id").groupBy("shingle").agg(
        F.max(F.struct("centrality", "id", "n_shingles", "position")).alias("centre")).select("shingle", "centre.*")
    return _sharing(shared, centres, F.col("some.id") != F.col("others.id"), percent).groupBy("x").agg(
        F.max_by("y", F.struct("common", "y")).alias("y"))


def _pairs_apart(shared: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All pairs of documents in different groups that may reach the similarity.

    For each shingle, the members of its largest group are not compared with each other, however
    many they are.
    """
    placed = shared.join(groups, F.col("id") == F.col("node"), "left").select(
        "shingle", "id", "n_shingles", "position", F.coalesce("component", "id").alias("group"))
    largest = placed.groupBy("shingle", "group").count().groupBy("shingle").agg(
        F.max_by("group", F.struct("count", "group")).alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    rest = placed.join(largest, "shingle").where(F.col("group") != F.col("largest"))
    once = (F.col("others.group") == F.col("some.largest")) | (F.col("some.id") < F.col("others.id"))
    return _sharing(rest, placed, (F.col("some.group") != F.col("others.group")) & once, percent)


def _similar(x: np.ndarray, y: np.ndarray, sizes: tuple[int, int], percent: int) -> bool:
    """Whether two sets of these sizes reach the similarity, given sorted values of their members.

    Members may share a value. Then the sets may overlap less than their values do, never more.
    """
    x, in_x = np.unique(x, return_counts=True)
    y, in_y = np.unique(y, return_counts=True)
    _, at_x, at_y = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    both = int(np.minimum(in_x[at_x], in_y[at_y]).sum())
    return 100 * both >= percent * (sum(sizes) - both)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int, dtype: type = np.uint64) -> DataFrame:
    """Pairs whose sets, stored as sorted values of ``dtype``, are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), dtype), np.frombuffer(y.as_buffer(), dtype)
                linked.append(_similar(x, y, (len(x), len(y)), percent))
            yield batch.select(["x", "y"]).filter(pa.array(linked, pa.bool_()))

    return _with_both(pairs.select("x", "y"), sets).select("x", "y", "of_x", "of_y").mapInArrow(
        compare, "x long, y long")


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_shingles, component_id, kept.

    component_id is the smallest document id that links lead to, and kept tells whether that is
    the document itself. Documents without words are linked with nothing. Rows with a NULL id are
    linked with nothing either and are kept. Rows that share an id count as one document: what is
    linked with one of them is linked with all.
    """
    workspace = Workspace(docs.sparkSession, "near-duplicates")
    stored = workspace.store
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = stored(_sketches(texts, words, percent), "sketches")
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = stored(usable.groupBy("a", "b", "n_shingles").agg(
        F.min("doc_id").alias("id"), F.first("signature").alias("signature"),
        F.first("prefix").alias("prefix")), "classes")
    sizes = stored(sketches.select("doc_id", "n_shingles", "a", "b"), "sizes")
    workspace.discard("sketches")

    def as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, words) for text in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([own.tobytes() for own in sets], pa.binary()),
                 pa.array([np.sort(own.astype(np.uint16)).tobytes() for own in sets], pa.binary())],
                ["id", "value", "short"])

    def links(pairs: DataFrame, name: str) -> DataFrame:
        pairs = stored(pairs, f"{name}-pairs")
        members = stored(pairs.select(F.explode(F.array("x", "y")).alias("doc_id")).distinct(), f"{name}-members")
        sets = stored(texts.join(members, "doc_id").mapInArrow(
            as_sets, "id long, value binary, short binary"), f"{name}-sets")
        # A quarter of each hash is enough to rule out most pairs, and is cheaper to bring together.
        likely = stored(_confirmed(pairs, sets.select("id", F.col("short").alias("value")), percent, np.uint16),
                        f"{name}-likely")
        found = stored(_confirmed(likely, sets.select("id", "value"), percent), f"{name}-links")
        workspace.discard(*(f"{name}-{step}" for step in ("pairs", "members", "sets", "likely")))
        return found

    nearest = _promising(_forest_neighbours(classes), classes.select("id", "signature"), percent).groupBy("y").agg(
        F.max_by("x", F.struct("equal", "x")).alias("x"))
    shared = stored(_shared_shingles(classes), "shared-shingles")
    central = _central_partners(shared, percent).select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"))
    groups = connected_components(links(nearest.select("x", "y").unionByName(central).distinct(), "first"))
    class_ids = stored(classes.select("a", "b", "n_shingles", "id"), "class-ids")
    workspace.discard("classes")
    more = links(_pairs_apart(shared, groups, percent).select("x", "y"), "more")

    same_id = sizes.where("doc_id is not null").join(class_ids, ["a", "b", "n_shingles"]).where(
        "doc_id > id").select(F.col("id").alias("x"), F.col("doc_id").alias("y"))
    groups = connected_components(more.unionByName(same_id), groups)
    component = F.coalesce("component", "doc_id")
    return sizes.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table, by two-word shingles."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicate_groups(docs, words=2)
