"""Text cleaning and tokenizing as built-in Spark column expressions.

Everything here maps ``Column`` to ``Column`` and stays inside the JVM, so it
is code-generated and never round-trips through a Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation characters (the same set as Python's string.punctuation).
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Right single quotation mark, used as a curly apostrophe ("it’s").
CURLY_APOSTROPHE = "’"

# Bodies that mark a comment as deleted by its author or removed by moderators.
TOMBSTONES = ("[deleted]", "[removed]")

# The zero-width-space HTML entity as the collector deletes it (without its ';').
ZERO_WIDTH_ENTITY = "&#x200B"

# ASCII white space: space, tab, line feed, carriage return, vertical tab, form feed.
ASCII_WHITESPACE_CLASS = "[ \\t\\n\\r\\x0B\\f]"

# Quote marks that a Treebank-style tokenizer makes tokens of their own.
QUOTE_MARKS = "«»“”‘„"

# Fused forms that a Treebank-style tokenizer splits in two.
FUSED_FORMS = {
    "cannot": ("can", "not"),
    "gimme": ("gim", "me"),
    "gonna": ("gon", "na"),
    "gotta": ("got", "ta"),
    "lemme": ("lem", "me"),
    "wanna": ("wan", "na"),
}

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_ascii(c: Column | str) -> Column:
    """Lower-case A-Z only; used for community names, which match ignoring ASCII case."""
    return F.translate(_col(c), _UPPER, _LOWER)


def lower_text(c: Column | str) -> Column:
    """Unicode full lower-case mapping, with its context rules ('İ' -> 'i̇', final 'Σ' -> 'ς')."""
    return F.lower(_col(c))


def sanitize(c: Column | str, newline: str = "") -> Column:
    """Clean a field as the collector does: line feeds first, then the entity text.

    Deleting line feeds glues the words on either side together; pass
    ``newline=" "`` to keep them apart instead. Carriage returns and a real
    U+200B stay, and so does the ';' after the entity.
    """
    text = F.replace(_col(c), F.lit("\n"), F.lit(newline))
    return F.replace(text, F.lit(ZERO_WIDTH_ENTITY), F.lit(""))


def strip_punctuation(c: Column | str, extra: str = "") -> Column:
    """Delete the 32 ASCII punctuation characters (and ``extra``), inserting nothing."""
    return F.translate(_col(c), ASCII_PUNCTUATION + extra, "")


def is_tombstone(c: Column | str, markers: Iterable[str] = TOMBSTONES) -> Column:
    markers = list(markers)
    if not markers:
        return F.lit(False)
    return _col(c).isin(markers)


def is_blank(c: Column | str) -> Column:
    """True for '' and for text made only of Unicode white space."""
    return _col(c).rlike(r"^[\p{IsWhite_Space}]*\z")


def whitespace_tokens(c: Column | str) -> Column:
    """Tokenize like Spark ML's ``Tokenizer``: lower-case, split at single ASCII white space.

    Trailing white space is dropped first, so leading and inner empty tokens
    stay, ``''`` gives ``['']`` and text of only white space gives ``[]``.
    """
    text = lower_text(c)
    trimmed = F.regexp_replace(text, ASCII_WHITESPACE_CLASS + "+\\z", "")
    return (F.when((trimmed == "") & (text != ""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, ASCII_WHITESPACE_CLASS)))


def ascii_words(c: Column | str) -> Column:
    """Words of a comment for counting.

    Lower-case, delete ASCII punctuation, split at ASCII white space and drop
    empty pieces. The curly apostrophe stays part of the word.
    """
    cleaned = strip_punctuation(lower_text(c))
    return F.regexp_extract_all(cleaned, F.lit("[^ \\t\\n\\r\\x0B\\f]+"), 0)


def treebank_split(c: Column | str) -> Column:
    """Split already-cleaned text into Treebank-style words.

    Splits at Unicode white space (no-break space separates, U+200B does
    not), makes each quote mark of ``QUOTE_MARKS`` a token of its own, and
    splits whole-token fused forms such as ``cannot`` into two words.
    """
    spaced = F.regexp_replace(_col(c), f"([{QUOTE_MARKS}])", " $1 ")
    pieces = F.regexp_extract_all(spaced, F.lit("[^\\p{IsWhite_Space}]+"), 0)
    fused = F.create_map(*[x for form, parts in FUSED_FORMS.items()
                           for x in (F.lit(form), F.array(*[F.lit(p) for p in parts]))])
    return F.flatten(F.transform(pieces, lambda t: F.coalesce(fused[t], F.array(t))))


def noun_job_tokens(c: Column | str) -> Column:
    """Tokens the noun job tags: lower-case, delete ASCII punctuation and ’, Treebank split."""
    return treebank_split(strip_punctuation(lower_text(c), CURLY_APOSTROPHE))


def remove_words(tokens: Column | str, words: Iterable[str]) -> Column:
    """Drop tokens whose lower case is in ``words``; order, repeats and empty tokens stay.

    Unlike ``array_except`` this keeps repeated tokens.
    """
    words = sorted(set(words))
    if not words:
        return _col(tokens)
    return F.filter(_col(tokens), lambda w: ~F.lower(w).isin(words))


def join_tokens(tokens: Column | str, sep: str = ",") -> Column:
    """Pack a token list into one string; ``[]`` gives ``''``."""
    return F.array_join(_col(tokens), sep)


def split_tokens(packed: Column | str, sep: str = ",") -> Column:
    """Unpack a packed list; ``''`` gives ``['']``."""
    return F.split(_col(packed), sep)


def text_length(c: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(c)).cast("long")
