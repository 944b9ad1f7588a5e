"""Words, hashes and tokens of document texts, for use inside Python tasks and column expressions."""

from __future__ import annotations

import functools
import hashlib
import os
import unicodedata
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX_2 = np.uint64(0xC2B2AE3D27D4EB4F)

#: Words and word stems whose tokens a worker remembers, and the longest word it remembers.
_REMEMBERED_WORDS = 400_000
_REMEMBERED_STEMS = 500_000
_REMEMBERED_LENGTH = 64


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of an Arrow string column, empty for NULL."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def split_words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text. ``bytes.split`` cuts at exactly the characters of ``WHITE_SPACE``."""
    return text.split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(hashes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
    hashes = (hashes ^ (hashes >> np.uint64(29))) * _MIX_2
    return hashes ^ (hashes >> np.uint64(32))


#: Byte-level vocabularies write a byte as the character of that number if it is visible in Latin-1,
#: and number the others from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN = sorted(set(range(256)) - set(_VISIBLE))
_BYTE_SYMBOLS = {byte: chr(byte) for byte in _VISIBLE} | {
    byte: chr(256 + i) for i, byte in enumerate(_HIDDEN)}


def _lower(word: str) -> str:
    """Lower-case a word of letters as the tokenizer does: each by itself, not by its neighbours."""
    return word.lower() if word.isalpha() and "Σ" not in word else word


def _ends_in_letter(word: str) -> bool:
    """Whether the last character is still a letter once it is normalized and in lower case.

    Some letters, such as İ, become two characters of which the last is a mark.
    """
    return unicodedata.normalize("NFC", word[-1:].lower())[-1:].isalpha()


class WordTokenizer:
    """Token ids of whole texts, for tokenizers that drop white space and case.

    Such a tokenizer never joins characters across a space, so a text's ids are its words' ids in
    order. It never joins a letter and a full stop or comma either, so words are remembered without
    them. The least recently used ones are forgotten first.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._remembered = functools.lru_cache(_REMEMBERED_WORDS)(self._word)
        self._remembered_stem = functools.lru_cache(_REMEMBERED_STEMS)(self._stem)

    def _word(self, word: str) -> bytes:
        if word[-1:] in (".", ",") and _ends_in_letter(word[:-1]):
            return self._remembered_stem(_lower(word[:-1])) + self._remembered_stem(word[-1])
        return self._remembered_stem(_lower(word)) if len(word) <= _REMEMBERED_LENGTH else self._stem(word)

    def _stem(self, stem: str) -> bytes:
        if stem.isalpha() and stem == stem.lower() and unicodedata.is_normalized("NFC", stem):
            # Nothing to normalize or to split: the vocabulary alone decides.
            symbols = stem if stem.isascii() else "".join([_BYTE_SYMBOLS[byte] for byte in stem.encode()])
            return array("I", [token.id for token in self._model.tokenize(symbols)]).tobytes()
        return array("I", self._tokenizer.encode(stem, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        words = (text or "").replace("\n", " ").split(" ")
        if len(max(words, key=len)) <= _REMEMBERED_LENGTH:
            return b"".join(map(self._remembered, words))
        return b"".join([self._remembered(word) if len(word) <= _REMEMBERED_LENGTH
                         else self._word(word) for word in words])


_tokenizers: dict[str, WordTokenizer] = {}


def tokenizer_source(path: str) -> Callable[[], WordTokenizer]:
    """A function that gives tasks the tokenizer defined in the file ``path``.

    The file (a few MB) is read once, here, and travels with the tasks, so executors need no copy.
    """
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    key = hashlib.sha256(definition.encode()).hexdigest()

    def get() -> WordTokenizer:
        if key not in _tokenizers:
            _tokenizers[key] = WordTokenizer(definition)
        return _tokenizers[key]

    return get


def default_tokenizer_path() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
