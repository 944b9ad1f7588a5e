"""Suffix rules of the lexicon-and-suffix part-of-speech tagger.

This is the first stage of a transformation-based tagger (Brill, "A Simple
Rule-Based Part of Speech Tagger", 1992): a word found in the lexicon takes
the lexicon's tag, any other word the tag of the first rule below that holds.
The tagger ignores context and calls unknown words nouns, so it reports more
nouns than a trained tagger would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Penn Treebank noun tags.
NOUN_TAGS = ("NN", "NNS", "NNP", "NNPS")

# Ordered (pattern, tag) rules for words missing from the lexicon; the first
# pattern that matches decides. Characters are code points.
SUFFIX_RULES = (
    (r"^[0-9]+\z", "CD"),                                   # only ASCII digits
    (r"^\P{L}*\z", "SYM"),                                  # no Unicode letter
    (r"(?s)^.{3,}ing\z", "VBG"),                            # -ing after 3+ characters
    (r"(?s)^.{3,}ed\z", "VBD"),                             # -ed after 3+ characters
    (r"(?s)^.{3,}ly\z", "RB"),                              # -ly after 3+ characters
    (r"(?s)^.{2,}(?:ous|ful|ive|able|ible|less)\z", "JJ"),  # adjective suffix after 2+
    (r"(?s)[^isu]s\z", "NNS"),                              # plural -s, not -is/-ss/-us
)
DEFAULT_TAG = "NN"


def suffix_tag(word: Column | str) -> Column:
    """Tag of a word by the suffix rules alone."""
    w = F.col(word) if isinstance(word, str) else word
    expr = None
    for pattern, tag in SUFFIX_RULES:
        cond = w.rlike(pattern)
        expr = F.when(cond, F.lit(tag)) if expr is None else expr.when(cond, F.lit(tag))
    return expr.otherwise(F.lit(DEFAULT_TAG))


def is_noun(tag: Column | str) -> Column:
    t = F.col(tag) if isinstance(tag, str) else tag
    return t.isin(list(NOUN_TAGS))
