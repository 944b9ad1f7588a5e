"""Token files: documents as token ids in patched frame-of-reference blocks.

A file row is one page: whole documents in ascending id order, up to about 262,144 tokens. A
page's payload cuts its ids into blocks of 128. Each block stores its minimum, the differences to
it packed at the width that fits 90 percent of them, and the high bits of the others (exceptions)
with their places. An index of block starts lets a reader decode any single block.

Payload layout, all little-endian:

    u4 ids | u4 blocks | u4 exceptions
    u4 minimum, u1 width, u4 start of packed bits, u4 start of exceptions   (one of each a block)
    u1 place, u4 high bits                                                 (one of each exception)
    packed differences, lowest bit first, 16 x width bytes a block
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.llm.words import default_tokenizer_path, tokenizer_source
from threadlens.session import work_dir

BLOCK = 128
PERCENTILE = 90
PAGE_TOKENS = 1 << 18

PAGE_SCHEMA = ("shard int, page int, first long, n_tokens long, doc_ids array<long>, "
               "lengths array<long>, payload binary")


def pack(ids: np.ndarray) -> bytes:
    """Encode token ids as one payload."""
    blocks = -(-len(ids) // BLOCK)
    values = np.zeros((blocks, BLOCK), np.uint32)
    values.ravel()[:len(ids)] = ids
    values.ravel()[len(ids):] = ids[-1] if len(ids) else 0
    lowest = values.min(axis=1, initial=np.iinfo(np.uint32).max)
    values -= lowest[:, None]
    cut = BLOCK * PERCENTILE // 100 - 1
    typical = np.partition(values, cut, axis=1)[:, cut] if blocks else np.zeros(0, np.uint32)
    widths = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.uint8)
    high = (values.astype(np.uint64) >> widths[:, None].astype(np.uint64)).astype(np.uint32)
    rows, places = np.nonzero(high)
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.int64) * (BLOCK // 8))])
    packed = np.zeros(starts[-1], np.uint8)
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        bits = (values[own][:, :, None] >> np.arange(width, dtype=np.uint32)) & np.uint32(1)
        coded = np.packbits(bits.astype(np.uint8).reshape(len(own), -1), axis=1, bitorder="little")
        packed[starts[own][:, None] + np.arange(coded.shape[1])] = coded
    exception_starts = np.searchsorted(rows, np.arange(blocks))
    return b"".join([
        np.array([len(ids), blocks, len(rows)], "<u4").tobytes(),
        lowest.astype("<u4").tobytes(), widths.tobytes(), starts[:-1].astype("<u4").tobytes(),
        exception_starts.astype("<u4").tobytes(), places.astype(np.uint8).tobytes(),
        high[rows, places].astype("<u4").tobytes(), packed.tobytes()])


def unpack(payload: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Decode the ids of blocks ``first`` to ``last`` (exclusive), or of the whole payload."""
    n_ids, blocks, exceptions = (int(x) for x in np.frombuffer(payload, "<u4", 3))
    at = 12

    def take(dtype: str, count: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(payload, dtype, count, at)
        at += part.nbytes
        return part

    lowest, widths, starts = take("<u4", blocks), take("u1", blocks), take("<u4", blocks)
    exception_starts = np.append(take("<u4", blocks), exceptions)
    places, high = take("u1", exceptions), take("<u4", exceptions)
    packed = np.frombuffer(payload, np.uint8, offset=at)
    last = blocks if last is None else min(last, blocks)
    values = np.zeros((max(0, last - first), BLOCK), np.uint32)
    for width in np.unique(widths[first:last]).tolist():
        if not width:
            continue
        own = np.flatnonzero(widths[first:last] == width)
        coded = packed[starts[first + own][:, None].astype(np.int64) + np.arange(BLOCK // 8 * width)]
        bits = np.unpackbits(coded, axis=1, bitorder="little").reshape(len(own), BLOCK, width)
        sums = np.zeros((len(own), BLOCK), np.uint32)
        for bit in range(width):
            sums |= bits[:, :, bit].astype(np.uint32) << np.uint32(bit)
        values[own] = sums
    own = slice(int(exception_starts[first]), int(exception_starts[last])) if last > first else slice(0)
    rows = np.repeat(np.arange(first, last), np.diff(exception_starts[first:last + 1])) if last > first \
        else np.zeros(0, np.int64)
    values[rows - first, places[own]] |= (
        high[own].astype(np.uint64) << widths[rows].astype(np.uint64)).astype(np.uint32)
    values += lowest[first:last, None]
    return values.ravel()[:n_ids - first * BLOCK]


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize every document and write token files to the new folder ``path``.

    ``end_id`` follows each document's ids. Documents are written in ascending id order (NULL ids
    first, rows with equal ids in order of their text), so that the order of shards and pages is
    the order of the corpus. A page ends at the first document end past 262,144 tokens; one
    longer document is a page of its own.
    """
    tokenizer = tokenizer_source(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer().encode
        shard, page, first = TaskContext.get().partitionId(), 0, 0
        ids, lengths, parts, held = [], [], [], 0

        def full_page() -> pa.RecordBatch:
            row = {"shard": shard, "page": page, "first": first, "n_tokens": held, "doc_ids": ids,
                   "lengths": lengths, "payload": pack(np.frombuffer(b"".join(parts), "<u4"))}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("shard", pa.int32()), ("page", pa.int32()), ("first", pa.int64()),
                ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("lengths", pa.list_(pa.int64())), ("payload", pa.binary())]))

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = encode(text.as_py()) + end
                ids.append(doc_id)
                lengths.append(len(part) // 4)
                parts.append(part)
                held += lengths[-1]
                if held >= PAGE_TOKENS:
                    yield full_page()
                    page, first = page + 1, first + held
                    ids, lengths, parts, held = [], [], [], 0
        if ids:
            yield full_page()

    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(pages, PAGE_SCHEMA).write.parquet(path))


def _with_starts(spark: SparkSession, path: str) -> DataFrame:
    """Pages with ``start``, the number of tokens in the corpus before the page."""
    pages = spark.read.schema(PAGE_SCHEMA).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each writing task: small at any corpus size.
    shards = pages.groupBy("shard").agg(F.sum("n_tokens").alias("total")).select(
        "shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start"))
    return pages.join(F.broadcast(shards), "shard").withColumn(
        "start", F.col("shard_start") + F.col("first"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: doc_id, start (tokens of all documents before it), ids."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, lengths, starts, ids in _decoded(batches):
            offsets = np.append(0, np.cumsum(lengths))
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(starts), pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32)))],
                ["doc_id", "start", "ids"])

    return _with_starts(spark, path).select("doc_ids", "lengths", "start", "payload").mapInArrow(
        documents, "doc_id long, start long, ids array<int>")


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """One row a document, from its ids as read back from token files, to compare corpora.

    Columns: doc_id; start, the tokens of all documents before it; n_tokens; ids_crc32, the CRC-32
    of the ids as little-endian unsigned 32-bit integers.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, lengths, starts, ids in _decoded(batches):
            content, ends = memoryview(ids.astype("<u4").tobytes()), np.cumsum(lengths) * 4
            crc = [zlib.crc32(content[end - 4 * length:end]) for end, length in zip(ends, lengths)]
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(starts), pa.array(lengths), pa.array(crc, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return _with_starts(spark, path).select("doc_ids", "lengths", "start", "payload").mapInArrow(
        digests, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _decoded(batches: Iterator[pa.RecordBatch]
             ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """For each page: document ids, their token counts, their starts, and all token ids."""
    for batch in batches:
        for doc_ids, lengths, start, payload in zip(*batch.columns):
            counts = lengths.values.to_numpy(zero_copy_only=False)
            yield (doc_ids.values, counts, start.as_py() + np.cumsum(counts) - counts,
                   unpack(payload.as_py()))


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize the ``documents`` table into token files, and describe each document read back."""
    path = work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path,
                      default_tokenizer_path(), end_id=2)
    return token_digests(spark, path)
