"""Pack documents into fixed-size token sequences, with as few sequences as possible.

Only the number of pieces of each length matters for the plan, and there are at most ``capacity``
lengths. So the plan is made on the driver from that histogram, whose size does not depend on the
corpus, in two steps:

1. Dominance reduction (Martello and Toth): a set of pieces is fixed as a sequence when no other
   set with the same piece can lead to fewer sequences. That holds for two pieces that fill a
   sequence exactly, for a piece that no other fits beside, and for a piece with its largest
   partner when no two others fit beside it.
2. Best fit decreasing for the rest: each piece goes to the fullest sequence that still has room.

Equal pieces are planned together, so both steps take a bounded number of operations. Spark then
ranks the pieces of each length and gives each rank its place.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.llm.words import default_tokenizer_path, tokenizer_source
from threadlens.session import work_dir

CAPACITY = 4096

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, part int"

#: (piece length, pieces of it in each sequence), in the order in which they lie there
Layout = tuple[tuple[int, int], ...]


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[Layout, int]]:
    """Layouts, each with its number of sequences, that hold ``counts[length]`` pieces a length."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    planned = _fix_dominating_sets(left, capacity)
    return planned + _best_fit(left, capacity)


def _fix_dominating_sets(left: np.ndarray, capacity: int) -> list[tuple[Layout, int]]:
    """Take sets that some best plan must contain out of ``left``, and return them."""
    fixed: list[tuple[Layout, int]] = []

    def fix(length: int, partner: int) -> None:
        n = left[length] // 2 if partner == length else min(left[length], left[partner])
        if n:
            left[length] -= n
            left[partner] -= n
            fixed.append((((length, 1), (partner, 1)), int(n)))

    if left[capacity]:
        fixed.append((((capacity, 1),), int(left[capacity])))
        left[capacity] = 0
    for length in range(capacity - 1, (capacity - 1) // 2, -1):
        fix(length, capacity - length)

    for length in range(capacity - 1, 0, -1):
        while left[length]:
            room = capacity - length
            left[length] -= 1  # the piece itself
            smallest = np.flatnonzero(left[:room + 1])[:2]
            left[length] += 1
            if not len(smallest):
                fixed.append((((length, 1),), int(left[length]) if 2 * length > capacity else 1))
                left[length] -= fixed[-1][1]
                continue
            pair = 2 * smallest[0] if left[smallest[0]] > 1 else smallest.sum() if len(smallest) > 1 else capacity
            if pair <= room:
                break  # two others fit beside it, and beside every shorter piece
            before = int(left[length])
            fix(length, int(np.flatnonzero(left[:room + 1])[-1]))
            if left[length] == before:
                break
    return fixed


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[Layout, int]]:
    """Best fit decreasing over groups of equal sequences, by the room they have left."""
    by_room: dict[int, list[tuple[Layout, int]]] = defaultdict(list)
    open_rooms = np.zeros(capacity + 1, bool)

    def put(room: int, layout: Layout, n: int) -> None:
        if n:
            by_room[room].append((layout, n))
            open_rooms[room] = True

    for length in np.flatnonzero(left)[::-1].tolist():
        pieces = int(left[length])
        while pieces:
            fitting = np.flatnonzero(open_rooms[length:])
            if len(fitting):
                room = length + int(fitting[0])
                layout, n = by_room[room].pop()
                open_rooms[room] = bool(by_room[room])
            else:
                room, layout, n = capacity, (), -(-pieces // (capacity // length))
            each = room // length
            full = min(n, pieces // each)
            put(room - each * length, (*layout, (length, each)), full)
            pieces -= full * each
            rest = n - full
            if rest and pieces:
                put(room - pieces * length, (*layout, (length, pieces)), 1)
                pieces, rest = 0, rest - 1
            if layout:
                put(room, layout, rest)
    return [group for groups in by_room.values() for group in groups]


def _places(planned: list[tuple[Layout, int]]) -> pd.DataFrame:
    """Runs of ranks: pieces ``rank``, ``rank + 1``... of a length lie at ``offset`` of sequences
    ``sequence``, ``sequence + 1``..."""
    rows, ranked, sequence = [], defaultdict(int), 0
    for layout, n in planned:
        offset = 0
        for length, each in layout:
            for _ in range(each):
                rows.append((length, ranked[length], sequence, offset))
                ranked[length] += n
                offset += length
        sequence += n
    places = pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"], dtype="int64")
    return places.sort_values(["length", "rank"], ignore_index=True)


def _pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, id_col: str,
            text_col: str) -> DataFrame:
    tokenizer = tokenizer_source(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = tokenizer().encode, TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = memoryview(encode(text.as_py()) + end)
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    own = ids[4 * start:4 * (start + capacity)]
                    rows.append((doc_id, piece, start, len(own) // 4, zlib.crc32(own), part))
            if rows:
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows), types)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "part"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
                       ).mapInArrow(cut, PIECE_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every document its place in sequences of at most ``capacity`` tokens.

    A document is the ids of its text and then ``end_id``; NULL and empty texts are ``end_id``
    alone. Only documents longer than ``capacity`` are cut. One row a piece: doc_id, piece (from
    0), start (tokens of the document before it), length, ids_crc32 (of the ids as little-endian
    unsigned 32-bit integers), sequence_id, offset (tokens of the sequence before it). Repeated
    rows are packed as often as they occur.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "pieces")
    _pieces(docs, tokenizer_path, end_id, capacity, id_col, text_col).write.parquet(path)
    pieces = spark.read.schema(PIECE_SCHEMA).parquet(path)

    # A part holds what one task has cut, so no group that is ranked here grows with the corpus.
    groups = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = groups.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    in_part = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("in_part", F.row_number().over(in_part) - 1).join(
        before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("in_part"))

    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(
        F.count("*").alias("n")).collect()}  # at most ``capacity`` rows
    places = _places(plan_sequences(counts, capacity))
    lengths, ranks = places["length"].to_numpy(), places["rank"].to_numpy()
    sequences, offsets = places["sequence"].to_numpy(), places["offset"].to_numpy()

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = np.searchsorted(lengths, np.arange(capacity + 2))
        for batch in batches:
            at = np.empty(len(batch), np.int64)
            rank = batch["rank"].to_numpy()
            for length, rows in batch.groupby("length").indices.items():
                own = ranks[first[length]:first[length + 1]]
                at[rows] = first[length] + np.searchsorted(own, rank[rows], "right") - 1
            yield batch.drop(columns="rank").assign(
                sequence_id=sequences[at] + rank - ranks[at], offset=offsets[at])

    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInPandas(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
               "sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the ``documents`` table into sequences of 4,096 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          default_tokenizer_path(), end_id=1)
