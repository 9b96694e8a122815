"""Column expressions for tag text: normalisation, tokens and word n-grams.

Everything here is a built-in Spark expression, so it runs inside the JVM and,
for the scalar parts, inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lectern.functions.charclass import digit_chars

# Tokens are maximal runs of two or more Unicode letters, digits or underscores.
# Java's ``\w`` is ASCII-only, so the classes are spelled out.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Stop words removed from the token stream before n-grams are formed.
STOP_WORDS = ("и", "или")

# Word n-gram lengths used for tag terms.
NGRAM_RANGE = (1, 3)


def normalize_tags(tags: Column) -> Column:
    """Lower-case, commas to spaces, one pass of double-space halving, drop digits.

    The order matters: halving runs once left to right, so four spaces become
    two, and digits are deleted last, so ``b2b`` becomes ``bb``.  Nothing is
    trimmed and a null stays null.
    """
    lowered = F.lower(tags)
    spaced = F.translate(lowered, ",", " ")
    halved = F.replace(spaced, F.lit("  "), F.lit(" "))
    return F.translate(halved, digit_chars(), "")


def tokens(text: Column, stop_words: tuple[str, ...] = STOP_WORDS) -> Column:
    """Array of word tokens of ``text`` in order, stop words removed."""
    found = F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)
    if not stop_words:
        return found
    return F.filter(found, lambda t: ~t.isin(*stop_words))


def ngrams(toks: Column, ngram_range: tuple[int, int] = NGRAM_RANGE) -> Column:
    """All runs of ``lo``..``hi`` consecutive tokens, joined by one space.

    ``sequence(1, 0)`` counts down in Spark, so each length is guarded by the
    array size.
    """
    lo, hi = ngram_range
    empty = F.array().cast("array<string>")
    parts = []
    for n in range(lo, hi + 1):
        grams = F.transform(F.sequence(F.lit(1), F.size(toks) - n + 1), _gram_at(toks, n))
        parts.append(F.when(F.size(toks) >= n, grams).otherwise(empty))
    return F.flatten(F.array(*parts))


def _gram_at(toks: Column, n: int):
    """One-argument lambda: the ``n`` tokens starting at 1-based position ``i``."""

    def gram(i: Column) -> Column:
        return F.array_join(F.slice(toks, i, n), " ")

    return gram
