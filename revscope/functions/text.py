"""Text expressions: sentences, lower-casing and word tokens.

Rules (all evaluated JVM-side with Java regular expressions):

* A sentence is a maximal run of characters other than ``. ! ?`` followed by any
  number of ``. ! ?``, trimmed of Unicode white space, and kept only when it holds
  at least one word character.
* Word characters are Unicode letters and decimal or other digits; a token is a
  maximal run of them in the lower-cased sentence, so ``don't`` gives ``don``, ``t``.
* Lower-casing maps each character on its own, independent of locale: Java's string
  lower-casing turns a dotted capital I into two characters and a final capital sigma
  into a final small sigma, so those two are mapped one-to-one first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTENCE_PATTERN = r"[^.!?]+[.!?]*"
WORD_CLASS = r"[\p{L}\p{Nd}\p{No}]"
TOKEN_PATTERN = WORD_CLASS + "+"
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"
# what stands before the first sentence with a word character, then that sentence
FIRST_SENTENCE_PATTERN = r"^(?:[^\p{L}\p{Nd}\p{No}]*[.!?])?+([^.!?\p{L}\p{Nd}\p{No}]*+[\p{L}\p{Nd}\p{No}][^.!?]*+[.!?]*+)"
NEGATORS = ("not", "no", "never")  # a token right after one of these is negated
NEGATION_PREFIX = "not_"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentences_of(text) -> Column:
    """Ordered array of the sentences of ``text`` (empty array for no sentence)."""
    pieces = F.regexp_extract_all(_col(text), F.lit(SENTENCE_PATTERN), 0)
    trimmed = F.transform(pieces, lambda s: F.regexp_replace(s, EDGE_SPACE_PATTERN, ""))
    return F.filter(trimmed, lambda s: s.rlike(WORD_CLASS))


def first_sentence(text) -> Column:
    """The first sentence of ``text``, NULL when it has none. The rest of the text isn't looked at."""
    found = F.regexp_extract(_col(text), FIRST_SENTENCE_PATTERN, 1)
    return F.nullif(F.regexp_replace(found, EDGE_SPACE_PATTERN, ""), F.lit(""))


def lower_chars(text) -> Column:
    """Character-by-character, locale-independent lower case."""
    return F.lower(F.translate(_col(text), "İΣ", "iσ"))


def tokens_of(sentence) -> Column:
    """Ordered lower-case word tokens of ``sentence``."""
    return F.regexp_extract_all(lower_chars(sentence), F.lit(TOKEN_PATTERN), 0)


def negated_terms(tokens) -> Column:
    """Terms of a token array: a token right after a negator becomes ``not_<token>``."""
    tokens = _col(tokens)
    negators = F.array(*[F.lit(n) for n in NEGATORS])
    return F.transform(
        tokens,
        lambda t, i: F.when(
            (i > 0) & F.array_contains(negators, F.get(tokens, i - 1)),
            F.concat(F.lit(NEGATION_PREFIX), t),
        ).otherwise(t),
    )
