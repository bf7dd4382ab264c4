"""Document fingerprints that add up: the fingerprint of a text is the sum over its paragraphs.

Each paragraph is hashed to a wide vector. Sums are taken modulo powers of two, so paragraphs may
come in any order, and one can be added or taken away without reading the rest. The vector has two
parts. ``exact`` is a digest of the paragraph in 64-bit lanes; equal sums mean equal paragraphs.
``sketch`` counts the paragraph's word triples in signed 32-bit lanes, which no text that fits into a
row can fill; the distance of two sketches estimates how many triples differ.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.llm.batches import in_small_batches
from weft.llm.shingles import ascii_words, shingle_hashes

EXACT_LANES = 8  # of 64 bits
SKETCH_LANES = 128  # of 32 bits


@dataclass(frozen=True)
class Fingerprint:
    """Sum of paragraph vectors; add and subtract them to insert and delete paragraphs."""

    exact: np.ndarray
    sketch: np.ndarray

    def __add__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact + other.exact, self.sketch + other.sketch)

    def __sub__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact - other.exact, self.sketch - other.sketch)

    def hex(self) -> str:
        return self.exact.astype("<u8").tobytes().hex() + self.sketch.astype("<i4").tobytes().hex()

    @staticmethod
    def from_hex(digits: str) -> Fingerprint:
        raw = bytes.fromhex(digits)
        return Fingerprint(np.frombuffer(raw[:8 * EXACT_LANES], "<u8"), np.frombuffer(raw[8 * EXACT_LANES:], "<i4"))


def _sketch(text: str) -> np.ndarray:
    lanes = np.zeros(SKETCH_LANES, np.int64)
    for hashes in shingle_hashes(ascii_words(text), 3):
        lane = (hashes & np.uint64(SKETCH_LANES - 1)).astype(np.int64)
        both = np.bincount(lane + SKETCH_LANES * (hashes >> np.uint64(63)).astype(np.int64), minlength=2 * SKETCH_LANES)
        lanes += both[:SKETCH_LANES] - both[SKETCH_LANES:]
    return lanes


def fingerprint(text: str | None) -> Fingerprint:
    """Fingerprint of a text, whose paragraphs are its lines; all zero for null and empty texts."""
    exact, sketch = np.zeros(EXACT_LANES, np.uint64), np.zeros(SKETCH_LANES, np.int64)
    for paragraph, times in Counter(text.split("\n") if text else ()).items():
        digest = blake2b(paragraph.encode("utf-8", "surrogatepass"), digest_size=8 * EXACT_LANES).digest()
        exact += np.frombuffer(digest, "<u8") * np.uint64(times)
        sketch += _sketch(paragraph) * times
    return Fingerprint(exact, sketch.astype(np.int32))


def estimate_likeness(a: Fingerprint, b: Fingerprint) -> float:
    """Estimated share of word triples in common, 0 to 1; 1 for equal fingerprints."""
    if np.array_equal(a.exact, b.exact):
        return 1.0
    apart = a.sketch.astype(float) - b.sketch.astype(float)
    whole = float((a.sketch.astype(float) ** 2).sum() + (b.sketch.astype(float) ** 2).sum())
    return min(1.0, max(0.0, 1.0 - float((apart ** 2).sum()) / whole)) if whole else 0.0


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Column of ``estimate_likeness`` for two columns of fingerprints; null beside a null."""
    return pd.Series([None if x is None or y is None else estimate_likeness(Fingerprint.from_hex(x), Fingerprint.from_hex(y))
                      for x, y in zip(a, b)], dtype=float)


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with the text columns named by the keys of ``columns`` replaced by their fingerprints.

    The values are the names of the new columns, hexadecimal strings. Null texts count as empty.
    Repeated rows and all other columns stay. A text that recurs within a few rows is read once.
    """
    kept = [c for c in docs.columns if c not in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hexed = lru_cache(2 * len(columns))(lambda text: fingerprint(text).hex())
        for batch in batches:
            rows = [[hexed(t) for t in row] for row in zip(*(batch[c].to_pylist() for c in columns))]
            new = zip(*rows) if rows else [()] * len(columns)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *(pa.array(c, pa.string()) for c in new)],
                                             [*kept, *columns.values()])

    schema = docs.select(*kept).schema
    for name in columns.values():
        schema = schema.add(name, "string")
    return in_small_batches(docs).mapInArrow(run, schema)
