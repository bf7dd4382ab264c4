"""Rows that refer to rows of other tables which don't exist."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.session import work_dir
from weft.sources.releases import replace_rows
from weft.sources.tables import read_table

# Column that refers to another table, and the column there.
REFERENCES = {
    "frontier_events.source_fetch_id": "web_fetches.fetch_id",
    "quality_ratings.record_id": "text_records.record_id",
    "text_vectors.record_id": "text_records.record_id",
    "nation.n_regionkey": "region.r_regionkey",
    "customer.c_nationkey": "nation.n_nationkey",
    "supplier.s_nationkey": "nation.n_nationkey",
    "orders.o_custkey": "customer.c_custkey",
    "lineitem.l_orderkey": "orders.o_orderkey",
    "lineitem.l_partkey": "part.p_partkey",
    "lineitem.l_suppkey": "supplier.s_suppkey",
    "labels.doc_id": "documents.doc_id",
}


def column(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One column of a table, given as ``table.column``, under the name ``value``."""
    table, key = name.split(".")
    return read_table(spark, base, table).select(F.col(key).cast("long").alias("value"))


def missing_values(spark: SparkSession, base: str, child: str, parent: str) -> DataFrame:
    """``child, value, n_rows``: values of a reference without a row they refer to.

    Equal values are counted before the join, so a frequent value is a single row there.
    """
    used = column(spark, base, child).where(F.col("value").isNotNull()).groupBy("value").agg(F.count("*").alias("n_rows"))
    return used.join(column(spark, base, parent), "value", "left_anti").select(F.lit(child).alias("child"), "value", "n_rows")


def reference_audit(spark: SparkSession, base: str, missing_table: str | None = None) -> DataFrame:
    """Per reference between two tables: rows, null references, rows that refer to nothing and the distinct values of these.

    The missing values themselves are stored at ``missing_table``.
    """
    path = missing_table or work_dir(spark, "reference_audit", base) + "/missing"
    missing = replace_rows(path, reduce(DataFrame.unionAll, [missing_values(spark, base, *r) for r in REFERENCES.items()]))
    faults = missing.groupBy("child").agg(F.sum("n_rows").alias("n_orphans"), F.count("*").alias("n_missing"))
    sizes = [column(spark, base, child).agg(F.lit(child).alias("child"), F.lit(parent).alias("parent"), F.count("*").alias("n_rows"),
                                            F.count_if(F.col("value").isNull()).alias("n_null")) for child, parent in REFERENCES.items()]
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_orphans", "n_missing")]
    return reduce(DataFrame.unionAll, sizes).join(faults, "child", "left").select("child", "parent", "n_rows", "n_null", *counts)


def _audit_sql(child: str, parent: str) -> str:
    (table, key), (other, other_key) = child.split("."), parent.split(".")
    orphan = f"{key} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {other} WHERE {other}.{other_key} = {table}.{key})"
    return f"""
SELECT '{child}' AS child, '{parent}' AS parent, count(*) AS n_rows, count(*) - count({key}) AS n_null,
       count(*) FILTER (WHERE orphan) AS n_orphans, count(DISTINCT {key}) FILTER (WHERE orphan) AS n_missing
FROM (SELECT {key}, {orphan} AS orphan FROM {table})"""


REFERENCE_AUDIT_SQL = "\nUNION ALL".join(_audit_sql(*r) for r in REFERENCES.items())
