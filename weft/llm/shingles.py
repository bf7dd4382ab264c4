"""Hashes of word sequences, for the operators that fingerprint or model whole texts inside tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import xxhash

# Shingles hashed at a time, so that a text of any length needs little memory beside itself.
BLOCK = 1 << 16


def ascii_words(text: str | None) -> list[bytes]:
    """Words of ``text`` with A-Z lower-cased, split at ASCII white space; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def shingle_hashes(words: Sequence[bytes], size: int, seed: int = 42) -> Iterator[np.ndarray]:
    """XXH64 of every run of ``size`` space-joined words, repeats included, as blocks of ``uint64``.

    A shorter sequence counts as one shingle of all its words; an empty one yields nothing.
    """
    if not words:
        return
    size = min(size, len(words))
    for start in range(0, len(words) - size + 1, BLOCK):
        part = words[start:start + BLOCK + size - 1]
        joined = map(b" ".join, zip(*(part[i:] for i in range(size)))) if size > 1 else part
        yield np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(seed)), np.uint64, len(part) - size + 1)
