"""Gap-free calendar series: one row per key and period between its first and last period."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_periods(counts: DataFrame, keys: Sequence[str], period: str, step: str,
                 measures: dict[str, object]) -> DataFrame:
    """Add the missing periods of each key's span, with ``measures`` set to their fill values.

    ``counts`` holds one row per (keys, period) with a date column ``period``; ``step`` is
    a Spark interval such as ``'1 day'`` or ``'1 month'``. Only per-key spans are expanded,
    so the output grows with the real span of each key, never with a global grid.
    """
    keys = list(keys)
    spans = counts.groupBy(*keys).agg(F.min(period).alias("_lo"), F.max(period).alias("_hi"))
    grid = spans.select(*keys, F.explode(F.sequence("_lo", "_hi", F.expr(f"INTERVAL {step}"))).alias(period))
    # Null keys are keys like any other, so they are compared null-safe.
    grid = grid.withColumnsRenamed({k: f"_{k}" for k in keys + [period]})
    same = reduce(and_, [grid[f"_{k}"].eqNullSafe(counts[k]) for k in keys + [period]])
    out = grid.join(counts, same, "left").drop(*keys, period).withColumnsRenamed({f"_{k}": k for k in keys + [period]})
    for name, fill in measures.items():
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(fill)))
    return out
