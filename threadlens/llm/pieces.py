"""SentencePiece encoding and decoding for vocabularies that merge pairs of symbols.

A text starts as single characters. An agenda holds every pair of adjacent symbols that together
are a piece of the vocabulary, best score first and, among equal scores, from left to right. The
pair on top is merged, which puts its new neighbours on the agenda, until none is left. A character
that is no piece becomes its UTF-8 bytes.

Two characters that stand next to each other in no piece are never merged, so texts are cut there,
and the pieces of a part are remembered.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from operator import concat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"  # how pieces write a space

#: A worker forgets the words it has met once it remembers this many, except those longer than
#: ``_LONG``, which it never remembers.
_REMEMBERED = 600_000
_LONG = 64

#: Characters of text that a worker encodes at a time, one whole text at least.
_AT_ONCE = 1_000_000


class PieceTokenizer:
    """Encodes texts with a SentencePiece model of the merging type.

    The vocabulary must hold a piece for each byte and no user-defined pieces.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_proto=model)
        numbers = range(library.vocab_size())
        self._bytes = [i for i in numbers if library.is_byte(i)]
        if len(self._bytes) != 256:
            raise ValueError("the vocabulary has no piece for each byte")
        self._ids = {library.id_to_piece(i): i for i in numbers
                     if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))}
        self._order = {piece: -library.get_score(i) for piece, i in self._ids.items() if len(piece) > 1}
        self._adjacent = {piece[i:i + 2] for piece in self._ids for i in range(len(piece) - 1)}
        # Words start at a space unless some piece goes on across one.
        crosses = any(pair[1] == SPACE != pair[0] for pair in self._adjacent)
        self._words = re.compile("(?s).+" if crosses else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+").findall
        # With these rules the library gives a word the same pieces alone as within a text.
        self._comparable = library.normalize(" x") == SPACE * 2 + "x" and not crosses
        #: Words for which the library gave other ids than the agenda.
        self.n_corrected = 0
        self._known: dict[str, bytes] = {}
        self._known_parts: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        words = [self._words(self.library.normalize(text or "")) for text in texts]
        known = self._known
        new = [word for word in set().union(*words) if word not in known]
        known.update(zip(new, map(self._word, new)))
        if self._comparable:
            self._check(new)
        encoded = [b"".join([known[word] for word in own]) for own in words]
        for memory in (known, self._known_parts):
            if len(memory) > _REMEMBERED:
                memory.clear()
        for word in new:
            if len(word) > _LONG:
                known.pop(word, None)
        return encoded

    def _check(self, words: list[str]) -> None:
        """Compare the ids of new words with the library's, which count where the two differ.

        The library puts a space before a text, so a word goes there without its first one. A lone
        space would leave nothing.
        """
        words = [word for word in words if word != SPACE]
        for word, ids in zip(words, self.library.encode([word[1:] for word in words], num_threads=1)):
            expected = array("I", ids).tobytes()
            if self._known[word] != expected:
                self._known[word] = expected
                self.n_corrected += 1

    def _word(self, word: str) -> bytes:
        parts, start, found = self._known_parts, 0, []
        cuts = [i for i, pair in enumerate(map(concat, word, word[1:]), 1) if pair not in self._adjacent]
        for end in (*cuts, len(word)):
            part, start = word[start:end], end
            ids = parts.get(part)
            if ids is None:
                ids = self._part(part)
                if len(part) <= _LONG:
                    parts[part] = ids
            found.append(ids)
        return b"".join(found)

    def _part(self, part: str) -> bytes:
        ids = array("I")
        for symbol in self._merged(part):
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids.extend([self._bytes[byte] for byte in symbol.encode()])
        return ids.tobytes()

    def _merged(self, part: str) -> list[str]:
        """The symbols that are left when nothing more can be merged."""
        order, end, symbols = self._order, len(part), list(part)
        following, preceding = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = []
        for left in range(end - 1):
            pair = part[left:left + 2]
            if pair in order:
                agenda.append((order[pair], left, pair))
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = following[left]
            if right == end or symbols[left] + symbols[right] != pair or not symbols[left]:
                continue  # one of the two has been merged since
            symbols[left], symbols[right] = pair, ""  # empty: now part of the symbol before it
            after, before = following[right], preceding[left]
            following[left] = after
            if after < end:
                preceding[after] = left
                longer = pair + symbols[after]
                if longer in order:
                    heappush(agenda, (order[longer], left, longer))
            if before >= 0:
                longer = symbols[before] + pair
                if longer in order:
                    heappush(agenda, (order[longer], before, longer))
        return [symbol for symbol in symbols if symbol]


@functools.lru_cache(2)
def _tokenizer(model: bytes) -> PieceTokenizer:
    return PieceTokenizer(model)


def default_model_path() -> str:
    """The merging SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _read_model(path: str) -> bytes:
    """The model (a few hundred KB) is read once, here, and travels with the tasks."""
    with open(path, "rb") as file:
        return file.read()


def _portions(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch after each ``size`` bytes of a text or list column; a longer row stays whole."""
    values = batch.column(column)
    lengths = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
    ends = np.cumsum(lengths.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, end - start)
        start = end


def _decoded(library, ids: pa.Array) -> pa.Array:
    return pa.array([library.decode(own.values.to_pylist()) if own.is_valid else "" for own in ids], pa.string())


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                  decode: bool = False) -> DataFrame:
    """Columns doc_id and ids (array of int), one row for each row of ``docs``.

    No ids for begin or end are added. A NULL text has no ids, like an empty one. With ``decode``, the
    column ``text`` follows, decoded from the ids as ``decode_pieces`` does, but by the same worker.
    """
    model = _read_model(model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(model)
        for batch in batches:
            for part in _portions(batch, "text", _AT_ONCE):
                encoded = tokenizer.encode(part.column("text").to_pylist())
                ends = np.cumsum([0, *map(len, encoded)]) // 4
                ids = np.frombuffer(b"".join(encoded), np.int32)
                columns = {"doc_id": part.column("doc_id"),
                           "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))}
                if decode:
                    columns["text"] = _decoded(tokenizer.library, columns["ids"])
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        encode, "doc_id long, ids array<int>" + ", text string" * decode)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the column ``text`` that the ids stand for.

    Bytes that are no UTF-8 become U+FFFD. NULL ids give an empty text.
    """
    model = _read_model(model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _tokenizer(model).library
        for batch in batches:
            for part in _portions(batch, "ids", _AT_ONCE):
                yield pa.RecordBatch.from_arrays([*part.columns, _decoded(library, part.column("ids"))],
                                                 ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode each document of the ``documents`` table, and describe both results.

    Columns: doc_id; n_tokens; ids_sha256, of the decimal ids joined by commas; decoded_sha256.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return encode_pieces(docs, default_model_path(), decode=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
