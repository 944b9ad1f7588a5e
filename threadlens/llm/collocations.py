"""Phrases whose words occur together more often than their parts would by chance.

Frequent phrases are found by dynamic itemset counting. The corpus lies in shards that are scanned in
a cycle. All words are counted from the first scan on. A longer phrase is counted as soon as both
phrases that it consists of but for one word, at its start and at its end, have been seen often
enough, wherever in the cycle that is, and until it has seen each shard once. So phrases of several
lengths are counted in one scan, and few that turn out to be rare.

Most phrases are rare, so the cycle counts in a table of fixed size, in which a phrase has the place
that its hash gives. Phrases may share a place. Then it shows more than each of them has, never less,
so no frequent phrase is missed. A last scan counts the phrases at frequent places by their words.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.words import hash_words, mix, text_bytes
from threadlens.llm.workspace import Workspace
from threadlens.operators.ranking import top_k

LONGEST = 5
THRESHOLD = 100
PHRASES = 2000
SHARDS = 4

#: Places in the table of counts. Tasks get a byte for each: 16 MB, whatever the size of the corpus.
#: With far more phrases than places, more rare ones are left for the last scan.
_PLACE_BITS = 24

#: The table is added up in this many parts.
_PARTS = 32

#: Text that is encoded at a time, in bytes; longer only if no phrase ends before.
_PAGE_BYTES = 2_000_000

#: Characters that no phrase crosses, all written as a full stop.
_BREAKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b".........")

_PAGE = "lang string, words array<string>, hashes binary, codes binary, n long, shard int"


def _pages(text: bytes) -> Iterator[bytes]:
    start = 0
    while start < len(text):
        end = start + _PAGE_BYTES
        if end < len(text):
            end = text.rfind(b".", start, end) + 1 or text.find(b".", end) + 1 or len(text)
        yield text[start:end]
        start = end


def _encoded(docs: DataFrame, shards: int) -> DataFrame:
    """Pages of texts of one language: distinct words, their hashes, and a code for each word in order.

    Code 0 is the end of a phrase. A page belongs to one shard.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        for batch in batches:
            texts = defaultdict(list)
            for lang, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                texts[lang].append(text)
            for lang, own in texts.items():
                for page in _pages(b".".join(own).translate(_BREAKS).lower()):  # changes A-Z only
                    coded = pa.array([b".", *page.replace(b".", b" . ").split()], pa.binary()).dictionary_encode()
                    words = coded.dictionary
                    listed = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words.cast(pa.string()))
                    codes = coded.indices.to_numpy().astype(np.int32)
                    hashes = mix(hash_words(words.to_pylist()) + hash_words([lang.encode()]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang]), listed, pa.array([hashes.tobytes()], pa.binary()),
                         pa.array([codes.tobytes()], pa.binary()), pa.array([np.count_nonzero(codes)]),
                         pa.array([number % shards], pa.int32())], ["lang", "words", "hashes", "codes", "n", "shard"])
                    number += 1

    return docs.mapInArrow(encode, _PAGE)


def _place(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _PLACE_BITS)).astype(np.int32)


def _known_phrases(hashes: np.ndarray, codes: np.ndarray, since: np.ndarray, longest: int
                   ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: the length, the positions of phrases to count, their places, and since when.

    ``since`` has for each place the step from which its phrases are part of longer ones, or 0. Words
    count from step 0, longer phrases from when both phrases that are one word shorter are frequent.
    """
    at = np.flatnonzero(codes)
    hashed, entered = hashes[codes], np.zeros(len(at), np.uint8)
    for length in range(1, longest + 1):
        places = _place(hashed[at])
        yield length, at, places, entered
        known = np.zeros(len(codes), np.uint8)
        # A place may be frequent for another phrase's sake before this one is counted at all.
        known[at] = np.where(since[places] > 0, np.maximum(since[places], entered), 0)
        at = np.flatnonzero((known[:-1] > 0) & (known[1:] > 0))
        entered = np.maximum(known[at], known[at + 1])
        hashed[at] = mix(hashed[at] + hashes[codes[at + length]])


def _read(batch: pa.RecordBatch) -> Iterator[tuple[pa.Scalar, pa.Array, np.ndarray, np.ndarray]]:
    for lang, words, hashes, codes in zip(*batch.columns):
        yield lang, words.values, np.frombuffer(hashes.as_buffer(), np.uint64), np.frombuffer(codes.as_buffer(), np.int32)


def _tallied(pages: DataFrame, table: DataFrame | None, since: np.ndarray, step: int, shards: int, longest: int,
             threshold: int) -> DataFrame:
    """The table of counts after one more scan: part, counts, and frequent, a bit for each place."""
    sent, size = zlib.compress(since.tobytes(), 1), (1 << _PLACE_BITS) // _PARTS  # mostly zeros
    count_type = np.min_scalar_type(2 * threshold)  # counts stop at the threshold

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since = np.frombuffer(zlib.decompress(sent), np.uint8)
        seen = np.zeros(len(since), count_type)
        for batch in batches:
            for _, _, hashes, codes in _read(batch):
                for _, _, places, entered in _known_phrases(hashes, codes, since, longest):
                    places, counts = np.unique(places[step - entered.astype(np.int32) < shards], return_counts=True)
                    more = seen[places] + np.minimum(counts, threshold).astype(count_type)
                    seen[places] = np.minimum(more, threshold)
        for part, own in enumerate(seen.reshape(_PARTS, size)):
            places = np.flatnonzero(own).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([places.tobytes()], pa.binary()),
                 pa.array([own[places].tobytes()], pa.binary())], ["part", "places", "counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, places, counts in zip(*batch.columns):
                own = tables.setdefault(part.as_py(), np.zeros(size, count_type))
                at = np.frombuffer(places.as_buffer(), np.int32) if places.is_valid else slice(None)
                own[at] += np.frombuffer(counts.as_buffer(), count_type)
                np.minimum(own, threshold, out=own)
        for part, own in tables.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([own.tobytes()], pa.binary()),
                 pa.array([np.packbits(own >= threshold).tobytes()], pa.binary())], ["part", "counts", "frequent"])

    added = pages.select("lang", "words", "hashes", "codes").mapInArrow(scan, "part int, places binary, counts binary")
    if table is not None:
        added = added.unionByName(table.select("part", F.lit(None).cast("binary").alias("places"), "counts"))
    return added.repartition(_PARTS, "part").mapInArrow(add_up, "part int, counts binary, frequent binary")


def _counted(pages: DataFrame, since: np.ndarray, longest: int) -> DataFrame:
    """Counts by words of all phrases at frequent places: lang, phrase, length, count, for each page."""
    sent = zlib.compress(since.tobytes(), 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since = np.frombuffer(zlib.decompress(sent), np.uint8)
        for batch in batches:
            for lang, words, hashes, codes in _read(batch):
                for length, at, places, _ in _known_phrases(hashes, codes, since, longest):
                    if length < longest:  # the longest ones have no place in the table
                        at = at[since[places] > 0]
                    keys = [f"word{i}" for i in range(length)]
                    counts = pa.table([codes[at + i] for i in range(length)], names=keys).group_by(
                        keys, use_threads=False).aggregate([([], "count_all")])
                    phrases = pc.binary_join_element_wise(
                        *[words.take(counts.column(key).combine_chunks()) for key in keys], " ")
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(lang, len(phrases)), phrases, pa.array(np.full(len(phrases), length, np.int32)),
                         counts.column("count_all").combine_chunks()], ["lang", "phrase", "length", "count"])

    return pages.select("lang", "words", "hashes", "codes").mapInArrow(
        count, "lang string, phrase string, length int, count long")


def frequent_phrases(docs: DataFrame, threshold: int = THRESHOLD, longest: int = LONGEST, shards: int = SHARDS,
                     text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Phrases with at least ``threshold`` occurrences, and the number of words, per language.

    Columns of the first table: lang, phrase (words joined by a space), length, count. Of the second:
    lang, n. A-Z are lower-cased; phrases are parts of the text between any of ``.,;:!?`` and line
    breaks, overlaps included. A NULL language is ``und``; a NULL text is empty.
    """
    stored = Workspace(docs.sparkSession, "collocations")
    pages = stored.store(_encoded(docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text")),
        shards), "pages", partition_by=["shard"])
    since, table, step = np.zeros(1 << _PLACE_BITS, np.uint8), None, 0
    # Until no phrase has become frequent for a full cycle.
    while step < shards or step - int(since.max()) < shards:
        table = stored.store(_tallied(pages.where(F.col("shard") == step % shards), table, since, step, shards,
                                      longest - 1, threshold), f"table-{step}")
        frequent = np.zeros((_PARTS, len(since) // _PARTS // 8), np.uint8)
        for part, bits in table.select("part", "frequent").collect():  # 2 MB
            frequent[part] = np.frombuffer(bits, np.uint8)
        if step:
            stored.discard(f"table-{step - 1}")
        step += 1
        since[np.unpackbits(frequent).astype(bool) & (since == 0)] = step
    counts = _counted(pages, since, longest).groupBy("lang", "phrase", "length").agg(F.sum("count").alias("count"))
    return (stored.store(counts.where(F.col("count") >= threshold), "frequent"),
            pages.groupBy("lang").agg(F.sum("n").alias("n")))


def collocations(docs: DataFrame, threshold: int = THRESHOLD, longest: int = LONGEST, phrases: int = PHRASES,
                 covered_percent: int = 100, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``phrases`` highest-scoring phrases of each language.

    Columns: lang, rank, phrase, a (its occurrences), l and r (those of its two parts), n (words of the
    language), score. A phrase is cut in two where 1000 * a * n / (l * r), rounded down, is lowest, at the
    first such place. A phrase is left out if a longer one holds it in ``covered_percent`` of its
    occurrences or more. Ties in score go to the more frequent phrase, then by UTF-8 bytes.
    """
    frequent, totals = frequent_phrases(docs, threshold, longest, text_col=text_col, lang_col=lang_col)
    frequent = frequent.select("lang", "phrase", "length", F.col("count").alias("a"))
    candidates = frequent.where("length > 1").withColumn("words", F.split("phrase", " "))

    def joined(first: Column, n: Column) -> Column:
        return F.array_join(F.slice("words", first, n), " ")

    cut, length = F.col("cut"), F.col("length")
    parts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), length - 1))).select(
        "lang", "phrase", "length", "a", "cut", joined(F.lit(1), cut).alias("left"), joined(cut + 1, length - cut).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        parts = parts.join(frequent.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    exact = "cast({} as decimal(19, 0))".format
    scored = parts.join(totals, "lang").withColumn(
        "score", F.expr(f"({exact('a')} * n * 1000) div ({exact('l')} * r)")).groupBy("lang", "phrase", "length", "a", "n").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    # A longer phrase that holds a phrase this often holds it in one with a single word more, too.
    longer = candidates.where("length > 2").select("lang", "a", F.explode(F.array(
        joined(F.lit(1), length - 1), joined(F.lit(2), length - 1))).alias("phrase"))
    covering = longer.groupBy("lang", "phrase").agg(F.max("a").alias("covering"))
    kept = scored.join(covering, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("covering") < covered_percent * F.col("a"), F.lit(True))).select(
        "lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # First within parts of a language, so that no task ranks all phrases of a large one.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    few = top_k(kept.withColumn("part", part), phrases, ["lang", "part"], order, rank_col=None)
    return top_k(few, phrases, ["lang"], order).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collocations of the ``documents`` table, per language."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet")).withColumn(
        "rank", F.col("rank").cast("long"))
