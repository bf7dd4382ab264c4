"""The versioned text change feed: current snapshot, history, diffs and deletions.

The winning row of a record is the one with the largest version, then the latest
``updated_at``, then the smallest text in binary order (null last). Winners are
picked with a map-side-combinable ``min`` over an ordering struct, so the choice is
associative: merging increments one by one gives the same table as one full run.
Tombstones stay in the stored snapshot for that reason (a later, older version must
not resurrect a deleted record) and are filtered out of what readers see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.operators.rows import asc, desc, pick_first
from weft.session import work_dir
from weft.sources.releases import replace_rows, stored_rows
from weft.sources.tables import read_table

RECORD_COLUMNS = ["version", "updated_at", "source", "lang_hint", "title", "text", "is_deleted"]
# Declared language codes kept by normalization.
KNOWN_LANGS = ["en", "de", "fr", "ru"]


def winners(changes: DataFrame) -> DataFrame:
    """The winning row of every record_id (tombstones included)."""
    order = desc("version") + desc("updated_at", "timestamp") + asc("text", nulls_last=True)
    return pick_first(changes, ["record_id"], order, RECORD_COLUMNS)


def live(snapshot: DataFrame) -> DataFrame:
    """Rows of a stored snapshot whose winner is not a tombstone, without the flag."""
    return snapshot.where(~F.col("is_deleted")).drop("is_deleted")


def snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Current live records computed from the whole change feed."""
    return live(winners(read_table(spark, base, "text_records")))


def texts(spark: SparkSession, base: str) -> DataFrame:
    """Live records with non-null text: the input of the corpus jobs."""
    return snapshot(spark, base).where(F.col("text").isNotNull())


def merge_snapshot(spark: SparkSession, table: str, changes: DataFrame) -> DataFrame:
    """Merge change rows into the snapshot table at ``table`` (insert, update and delete).

    The stored table keeps each record's winning row, tombstones included; readers see the
    old version until the new one is complete. Returns the live rows of the new table.
    """
    cols = ["record_id"] + RECORD_COLUMNS
    incoming, stored = changes.select(*cols), stored_rows(spark, table)
    if stored is not None:
        incoming = stored.unionByName(incoming)
    return live(replace_rows(table, winners(incoming)))


RECORD_SNAPSHOT_MERGE_SQL = """
SELECT record_id, version, updated_at, source, lang_hint, title, text FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY record_id ORDER BY version DESC NULLS LAST, updated_at DESC NULLS LAST,
                               text ASC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM text_records)) WHERE rn = 1 AND NOT is_deleted
"""


def record_snapshot_merge(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Apply the whole change feed to the snapshot table and return its live rows."""
    table = table or work_dir(spark, "record_snapshot", base) + "/snapshot"
    return merge_snapshot(spark, table, read_table(spark, base, "text_records"))


def _version_rows(changes: DataFrame) -> DataFrame:
    order = desc("updated_at", "timestamp") + asc("text", nulls_last=True)
    return pick_first(changes, ["record_id", "version"], order,
                      ["updated_at", "source", "lang_hint", "title", "text", "is_deleted"])


def _history_view(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy("record_id").orderBy("version")
    top = Window.partitionBy("record_id")
    return rows.select(
        "record_id", "version", F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"), "is_deleted",
        ((F.col("version") == F.max("version").over(top)) & ~F.col("is_deleted")).alias("is_current"))


def merge_history(spark: SparkSession, table: str, changes: DataFrame) -> DataFrame:
    """Merge change rows into the per-version history table at ``table``; return the history."""
    cols = ["record_id", "version", "updated_at", "source", "lang_hint", "title", "text", "is_deleted"]
    incoming, stored = changes.select(*cols), stored_rows(spark, table)
    if stored is not None:
        incoming = stored.unionByName(incoming)
    return _history_view(replace_rows(table, _version_rows(incoming.where(F.col("version").isNotNull()))))


RECORD_HISTORY_SQL = """
WITH v AS (SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY record_id, version ORDER BY updated_at DESC NULLS LAST, text ASC NULLS LAST) rn
  FROM (SELECT DISTINCT * FROM text_records WHERE version IS NOT NULL)) WHERE rn = 1)
SELECT record_id, version, updated_at AS valid_from,
       LEAD(updated_at) OVER (PARTITION BY record_id ORDER BY version) AS valid_to, is_deleted,
       (version = MAX(version) OVER (PARTITION BY record_id) AND NOT is_deleted) AS is_current
FROM v
"""


def record_history(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Every version of every record with its validity interval, kept in a merged history table."""
    table = table or work_dir(spark, "record_history", base) + "/history"
    return merge_history(spark, table, read_table(spark, base, "text_records"))


def _cutoffs(changes: DataFrame) -> tuple:
    """Default diff cut-offs: the median and the 90th percentile of ``updated_at``."""
    row = changes.agg(F.percentile_approx("updated_at", [0.5, 0.9], 10000).alias("q")).first()
    return tuple(row["q"]) if row["q"] else (None, None)


def snapshot_diff(spark: SparkSession, base: str, t1=None, t2=None) -> DataFrame:
    """Records added, removed or changed between the snapshots at cut-offs ``t1 < t2``."""
    changes = read_table(spark, base, "text_records")
    if t1 is None or t2 is None:
        t1, t2 = _cutoffs(changes)
    a = live(winners(changes.where(F.col("updated_at") <= F.lit(t1)))).select(
        "record_id", F.col("version").alias("version_t1"), F.col("text").alias("text_t1"))
    b = live(winners(changes.where(F.col("updated_at") <= F.lit(t2)))).select(
        "record_id", F.col("version").alias("version_t2"), F.col("text").alias("text_t2"), F.lit(True).alias("_in2"))
    a = a.withColumn("_in1", F.lit(True))
    j = a.join(b, "record_id", "full")
    change = (F.when(F.col("_in1").isNull(), F.lit("added"))
              .when(F.col("_in2").isNull(), F.lit("removed"))
              .when(~F.col("version_t1").eqNullSafe(F.col("version_t2")) | ~F.col("text_t1").eqNullSafe(F.col("text_t2")),
                    F.lit("changed")))
    return j.select("record_id", change.alias("change"), "version_t1", "version_t2").where(F.col("change").isNotNull())


LANG_HINT_NORMALIZE_SQL = """
WITH s AS (""" + RECORD_SNAPSHOT_MERGE_SQL + """)
SELECT record_id, lang_hint,
       CASE WHEN regexp_extract(lower(trim(lang_hint)), '^[^-_]*') IN ('en', 'de', 'fr', 'ru')
            THEN regexp_extract(lower(trim(lang_hint)), '^[^-_]*') END AS lang
FROM s
"""


def normalized_lang(hint) -> F.Column:
    """Declared language hint trimmed, lower-cased and cut at '-' or '_'; null unless a known code."""
    code = F.regexp_extract(F.lower(F.trim(hint)), r"^[^-_]*", 0)
    return F.when(code.isin(*KNOWN_LANGS), code)


def lang_hint_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Each live record's declared language reduced to one of a few codes (or null)."""
    return snapshot(spark, base).select("record_id", "lang_hint", normalized_lang(F.col("lang_hint")).alias("lang"))


DELETION_PROPAGATION_SQL = """
WITH w AS (SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY record_id ORDER BY version DESC NULLS LAST, updated_at DESC NULLS LAST,
                               text ASC NULLS LAST) AS rn FROM text_records) WHERE rn = 1 AND is_deleted),
v AS (SELECT record_id, COUNT(*) n FROM text_vectors GROUP BY 1),
r AS (SELECT record_id, COUNT(*) n FROM quality_ratings GROUP BY 1)
SELECT w.record_id, w.updated_at AS deleted_at, COALESCE(v.n, 0) AS n_vectors, COALESCE(r.n, 0) AS n_ratings
FROM w LEFT JOIN v ON v.record_id = w.record_id LEFT JOIN r ON r.record_id = w.record_id
WHERE v.n IS NOT NULL OR r.n IS NOT NULL
"""


def deletion_propagation(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Vectors and ratings still attached to deleted records; cleaned copies of both tables are written.

    The cleaned tables (rows of deleted records removed) go to ``out``/text_vectors and
    ``out``/quality_ratings. Returns the per-record report of what was removed.
    """
    out = out or work_dir(spark, "deletion_propagation", base)
    deleted = (winners(read_table(spark, base, "text_records")).where(F.col("is_deleted"))
               .select("record_id", F.col("updated_at").alias("deleted_at")))
    vectors = read_table(spark, base, "text_vectors")
    ratings = read_table(spark, base, "quality_ratings")
    nv = vectors.groupBy("record_id").agg(F.count(F.lit(1)).alias("n_vectors"))
    nr = ratings.groupBy("record_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    report = (deleted.join(nv, "record_id", "left").join(nr, "record_id", "left")
              .where(F.col("n_vectors").isNotNull() | F.col("n_ratings").isNotNull())
              .select("record_id", "deleted_at", F.coalesce("n_vectors", F.lit(0)).alias("n_vectors"),
                      F.coalesce("n_ratings", F.lit(0)).alias("n_ratings")))
    gone = deleted.select("record_id")
    vectors.join(gone, "record_id", "left_anti").write.mode("overwrite").parquet(out + "/text_vectors")
    ratings.join(gone, "record_id", "left_anti").write.mode("overwrite").parquet(out + "/quality_ratings")
    return report
