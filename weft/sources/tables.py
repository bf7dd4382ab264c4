"""Table reads and writes with declared schemas.

The crawl and corpus tables are read with the schemas below so that streams
(which cannot infer) and batch jobs see identical types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, str] = {
    "web_fetches": (
        "fetch_id BIGINT, crawl_id STRING, url STRING, host STRING, fetched_at TIMESTAMP, "
        "ingested_at TIMESTAMP, status INT, mime STRING, fetch_ms INT, redirect_to STRING, "
        "headers STRING, html STRING"
    ),
    "frontier_events": (
        "event_id BIGINT, at TIMESTAMP, kind STRING, url STRING, host STRING, worker STRING, "
        "attempt INT, source_fetch_id BIGINT"
    ),
    "host_policies": (
        "policy_id BIGINT, host STRING, action STRING, path_prefix STRING, effective_from TIMESTAMP, "
        "effective_to TIMESTAMP, max_rps DOUBLE"
    ),
    "text_records": (
        "record_id BIGINT, version INT, updated_at TIMESTAMP, source STRING, lang_hint STRING, "
        "title STRING, text STRING, is_deleted BOOLEAN"
    ),
    "quality_ratings": (
        "rating_id BIGINT, record_id BIGINT, rater STRING, quality INT, toxic INT, rated_at TIMESTAMP"
    ),
    "text_vectors": "record_id BIGINT, encoder STRING, vec ARRAY<FLOAT>, made_at TIMESTAMP",
    "dialog_turns": (
        "dialog_id BIGINT, turn_no INT, role STRING, text STRING, sent_at TIMESTAMP, channel STRING"
    ),
    "eval_items": "item_id BIGINT, suite STRING, text STRING, answer STRING",
    "events": (
        "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING"
    ),
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "region": "r_regionkey INT, r_name STRING",
    "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
    "customer": "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING",
    "supplier": "s_suppkey BIGINT, s_name STRING, s_nationkey INT, s_acctbal DOUBLE",
    "part": (
        "p_partkey BIGINT, p_name STRING, p_brand STRING, p_type STRING, p_size INT, p_retailprice DOUBLE"
    ),
    "orders": (
        "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
        "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"
    ),
    "lineitem": (
        "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, l_quantity DOUBLE, "
        "l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, l_returnflag STRING, "
        "l_linestatus STRING, l_shipdate TIMESTAMP_NTZ"
    ),
}


def schema_of(name: str) -> T.StructType:
    return T.StructType.fromDDL(SCHEMAS[name])


def column_names(name: str) -> list[str]:
    """Top-level column names of a declared table, without a Spark session."""
    names, depth, start = [], 0, 0
    ddl = SCHEMAS[name]
    for i, ch in enumerate(ddl + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].split()[0])
            start = i + 1
    return names


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a folder holding ``<name>.parquet`` files."""
    return spark.read.parquet(table_path(base, name))


def read_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the table ``name`` of ``base`` with the declared schema.

    The table is a file ``<name>.parquet``, a folder of that name with part files, or several
    files ``<name>*.parquet``; what arrives later in any of these places is picked up
    incrementally. A table that doesn't exist raises, as in a batch read.
    """
    path = f"{base.rstrip('/')}/{name}*.parquet"
    spark.read.schema(schema_of(name)).parquet(path)  # raises if nothing matches
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write a table, replacing any previous content of ``path`` by default."""
    w = df.write.mode(mode).format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
