"""Row selection and numbering: one winning row per key, or each row's place, under a total order.

Winners are chosen with ``min`` over a struct of ordering fields followed by the
payload. ``min`` is an ordinary aggregate, so Spark combines map-side before the
shuffle and a hot key never has to be sorted or buffered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.session import cut_lineage


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def asc(c: str | Column, nulls_last: bool = False) -> list[Column]:
    """Ascending key (nulls first unless ``nulls_last``)."""
    col = _c(c)
    return [col.isNull(), col] if nulls_last else [col]


def desc(c: str | Column, kind: str = "number") -> list[Column]:
    """Descending key with nulls last, for numbers, booleans or timestamps."""
    col = _c(c)
    if kind == "timestamp":
        neg = -F.unix_micros(col.cast("timestamp"))
    elif kind == "boolean":
        neg = -col.cast("int")
    else:
        neg = -col
    return [col.isNull(), neg]


def pick_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column], payload: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order``, then by ``payload``.

    ``order`` is a flat list of key columns as built by :func:`asc` / :func:`desc`.
    Returns ``keys`` plus ``payload`` columns.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    best = F.min(F.struct(*fields, F.struct(*[F.col(p) for p in payload]).alias("_p"))).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best._p.{p}").alias(p) for p in payload])


def number_rows(rows: DataFrame, keys: Sequence[str], order: Sequence[str], place: str = "place",
                total: str = "total") -> DataFrame:
    """Adds each row's ``place`` within its ``keys`` by ``order``, from 0, and the ``total`` of rows there.

    One sort by range spreads a hot key over many tasks. The rows that each sorted part holds of a key
    then say at which place the next part starts. Nulls sort first; null keys are keys like any other.
    """
    sort = [*keys, *order]
    ids = cut_lineage(rows.repartitionByRange(*sort).sortWithinPartitions(*sort)
                      .withColumn("_at", F.monotonically_increasing_id()))
    # The upper bits of such an id are the number of the part, the lower 33 count its rows.
    keyed = ids.withColumns({"_key": F.struct(*keys) if keys else F.lit(0), "_part": F.shiftright("_at", 33)})
    key = Window.partitionBy("_key")
    before = F.sum("_n").over(key.orderBy("_part")) - F.col("_n")
    parts = (keyed.groupBy("_key", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
             .select("_key", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(key).alias(total)))
    return (keyed.join(parts, ["_key", "_part"])
            .select(*rows.columns, (F.col("_at") + F.col("_shift")).alias(place), total))
