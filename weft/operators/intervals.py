"""Overlapping intervals flattened to disjoint ones, of which each belongs to the interval that takes precedence."""

from __future__ import annotations

from collections.abc import Iterable
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

PIECES = "array<struct<start:bigint,end:bigint,value:double>>"


def sweep(intervals: Iterable[dict]) -> list[tuple[int, int, float]]:
    """Stretches ``[start, end)`` with the ``value`` of the interval that counts there.

    Intervals are dicts with ``start, end, since, id, value``. Where several overlap, the one with the
    latest ``since`` counts, ties going to the smallest ``id``. Stretches of intervals without a value
    are left out. Each interval enters and leaves a heap once, however many overlap.
    """
    waiting = sorted((i for i in intervals if i["start"] < i["end"]), key=lambda i: i["start"])
    bounds = sorted({b for i in waiting for b in (i["start"], i["end"])})
    active: list[tuple] = []
    pieces, at = [], 0
    for start, end in zip(bounds, bounds[1:]):
        while at < len(waiting) and waiting[at]["start"] <= start:
            heappush(active, (-waiting[at]["since"], waiting[at]["id"], at))
            at += 1
        while active and waiting[active[0][2]]["end"] <= start:
            heappop(active)
        if active and waiting[active[0][2]]["value"] is not None:
            pieces.append((start, end, waiting[active[0][2]]["value"]))
    return pieces


def in_effect(intervals: str | Column) -> Column:
    """``sweep`` over a column with arrays of intervals: arrays of structs ``start, end, value``."""

    def run(groups: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("start", "end", "value"), p)) for p in sweep(g)] for g in groups], dtype=object)

    return F.pandas_udf(run, PIECES)(intervals)
