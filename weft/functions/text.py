"""Text expressions: words, normalization, lines and n-grams, all as Spark SQL built-ins.

A word is a maximal run of Unicode letters and decimal digits. Whitespace means
Unicode white space (Java's ``(?U)\\s``), so non-breaking and ideographic spaces count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a maximal run of Unicode letters and decimal digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"
# Runs of Unicode white space, and the same at both ends of a string.
SPACE_RUN = r"(?U)\s+"
EDGE_SPACE = r"(?U)^\s+|\s+$"
# Lines whose key holds one of these phrases are license or copyright boilerplate.
LICENSE_PHRASES = ["license", "copyright", "all rights reserved"]


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, build: Callable[[Column], Column]) -> Column:
    """``build(value)``, with ``value`` computed once per row however often ``build`` uses it.

    A column used several times in an expression is a copy of its whole expression in each place. Spark
    computes an argument of a lambda once.
    """
    return F.element_at(F.transform(F.array(value), build), 1)


def words(text: str | Column, lower: bool = True) -> Column:
    """Array of the words of ``text``, lower-cased first by default."""
    t = _c(text)
    return F.regexp_extract_all(F.lower(t) if lower else t, F.lit(WORD_PATTERN), 0)


def normalize_space(text: str | Column) -> Column:
    """Lower-cased text with every white-space run turned into one space, then trimmed."""
    return F.trim(F.regexp_replace(F.lower(_c(text)), SPACE_RUN, " "))


def strip_space(text: str | Column) -> Column:
    """Text without leading and trailing Unicode white space."""
    return F.regexp_replace(_c(text), EDGE_SPACE, "")


def lines(text: str | Column) -> Column:
    """Lines of ``text`` split at ``\\n``, empty lines and trailing ones kept."""
    return F.split(_c(text), "\n", -1)


def ngrams(word_array: str | Column, n: int) -> Column:
    """Distinct space-joined ``n``-word sequences of a word array.

    A sequence shorter than ``n`` is one n-gram of all its words; an empty one has none.
    """

    def build(w: Column) -> Column:
        k = F.size(w)
        # Built from O(1) element lookups: `slice` copies the whole array on each call,
        # which would make n-grams of long texts quadratic.
        full = F.transform(F.sequence(F.lit(1), F.greatest(k - n + 1, F.lit(1))),
                           lambda i: F.concat_ws(" ", *[F.element_at(w, i + j) for j in range(n)]))
        return F.array_distinct(
            F.when(k >= n, full).when(k > 0, F.array(F.array_join(w, " "))).otherwise(F.array().cast("array<string>")))

    # The array is bound as a lambda argument, which Spark evaluates once per row; a
    # plain column reference could be inlined by the optimizer and recomputed per position.
    return F.element_at(F.transform(F.array(_c(word_array)), build), 1)


def run_hashes(word_array: str | Column, doublings: int) -> Column:
    """A 64-bit hash of every run of ``2 ** doublings`` words, made from hashes of its halves; none in a shorter array.

    Equal runs have equal hashes. That costs far less than writing out the runs as :func:`ngrams` does.
    """
    def longer(hashes: Column, length: int) -> Column:
        if length == 2 ** doublings:
            return hashes
        n = F.greatest(F.size(hashes) - length, F.lit(0))
        pairs = F.zip_with(F.slice(hashes, F.lit(1), n), F.slice(hashes, F.lit(length + 1), n), lambda a, b: F.xxhash64(a, b))
        return once(pairs, lambda h: longer(h, 2 * length))

    return once(F.transform(_c(word_array), lambda w: F.xxhash64(w)), lambda h: longer(h, 1))


def char_count(text: str | Column) -> Column:
    """Number of Unicode code points."""
    return F.char_length(_c(text))
