"""Top-k rows per group under a total order, split so a hot group is ranked in parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank", salt_col: str | None = None, salts: int = 16) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order`` and number them 1..k.

    When ``salt_col`` is given, each group is first cut into ``salts`` slices by a hash
    of that column and the top ``k`` of every slice is kept; the final ranking then
    sorts at most ``salts * k`` rows per group however large the group is.
    """
    keys = list(keys)
    if salt_col is not None:
        sliced = df.withColumn("_slice", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salts)))
        w1 = Window.partitionBy(*keys, "_slice").orderBy(*order)
        df = sliced.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_slice")
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
