"""MinHash band keys for near-duplicate candidate search (Broder, 1997).

Signatures use a multiply-shift hash family over 64-bit shingle hashes; the
computation runs vectorized in numpy inside an Arrow-batched pandas UDF, one
row (document) at a time, and returns only the band keys.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# 20 bands of 5 rows: a pair with Jaccard 0.8 shares a band with probability 0.9996.
BANDS = 20
ROWS = 5
SEED = 20240611


def _coefficients(n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    a = rng.integers(1, 2**63 - 1, size=n, dtype=np.int64).astype(np.uint64) | np.uint64(1)
    b = rng.integers(0, 2**63 - 1, size=n, dtype=np.int64).astype(np.uint64)
    return a, b


def band_keys_udf(bands: int = BANDS, rows: int = ROWS, seed: int = SEED):
    """A pandas UDF: array<bigint> shingle hashes -> array<bigint> of ``bands`` band keys."""
    a, b = _coefficients(bands * rows, seed)

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def band_keys(hashes: pd.Series) -> pd.Series:
        out = []
        with np.errstate(over="ignore"):
            for h in hashes:
                if h is None or len(h) == 0:
                    out.append([])
                    continue
                x = np.asarray(h, dtype=np.int64).astype(np.uint64)
                sig = (np.outer(a, x) + b[:, None]).min(axis=1).reshape(bands, rows)
                out.append([hash((i,) + tuple(int(v) for v in band)) for i, band in enumerate(sig)])
        return pd.Series(out)

    return band_keys


def shingle_hashes(word_array: Column, n: int) -> Column:
    """64-bit hashes of the distinct ``n``-word shingles of a word array."""
    from weft.functions.text import ngrams
    return F.array_distinct(F.transform(ngrams(word_array, n), lambda s: F.xxhash64(s)))
