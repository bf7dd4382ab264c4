"""Chat transcripts: turn cleanup, assembly, redaction, response latency and JSON Lines export.

All jobs share one cleanup of the turn log: exact repeats are dropped, rows
without a turn number are dropped, roles are trimmed and lower-cased, and per
(dialog, turn) the latest row wins (a correction). The winner is picked with a
``min`` over an ordering struct, so a dialog's rows are combined map-side and
never sorted as a group. Assembly then builds one ordered array per dialog,
which is the output itself; its role-order flags are computed on that array
with higher-order functions, so no second shuffle or window is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.functions.pii import redact
from weft.functions.text import strip_space
from weft.operators.rows import asc, desc, pick_first
from weft.operators.stats import exact_median
from weft.session import work_dir
from weft.sources.tables import read_table

# Roles a transcript may hold; anything else breaks the role order.
ROLES = ["system", "user", "assistant"]

TURN_TYPE = T.ArrayType(T.StructType([
    T.StructField("turn_no", T.IntegerType()),
    T.StructField("role", T.StringType()),
    T.StructField("text", T.StringType()),
]))

ASSEMBLY_SCHEMA = T.StructType([
    T.StructField("dialog_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("n_turns", T.IntegerType()),
    T.StructField("turns", TURN_TYPE),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("missing_turns", T.BooleanType()),
    T.StructField("bad_role_order", T.BooleanType()),
])


def kept_turns(turns: DataFrame) -> DataFrame:
    """One row per (dialog_id, turn_no): the latest correction, ties to the smallest text, nulls last."""
    t = turns.dropDuplicates().where(F.col("turn_no").isNotNull())
    t = t.withColumn("role", F.lower(strip_space("role")))
    order = desc("sent_at", "timestamp") + asc("text", nulls_last=True)
    return pick_first(t, ["dialog_id", "turn_no"], order, ["sent_at", "role", "text", "channel"])


def _role_order_broken(turns: Column) -> Column:
    """True when a role is unknown, a system turn is not first, or two adjacent non-system turns share a role."""
    def role(i: Column) -> Column:
        return F.element_at(turns, i)["role"]

    unknown = F.exists(turns, lambda x: x["role"].isNotNull() & ~x["role"].isin(*ROLES))
    later = F.sequence(F.lit(2), F.greatest(F.size(turns), F.lit(2)))
    late_system = F.exists(later, lambda i: (i <= F.size(turns)) & F.coalesce(role(i) == "system", F.lit(False)))
    repeat = F.exists(later, lambda i: (i <= F.size(turns)) & F.coalesce(
        (role(i) != "system") & (role(i - 1) != "system") & (role(i) == role(i - 1)), F.lit(False)))
    return F.coalesce(unknown, F.lit(False)) | late_system | repeat


def assemble(kept: DataFrame) -> DataFrame:
    """One transcript row per dialog from kept turns."""
    g = kept.groupBy("dialog_id").agg(
        F.min("channel").alias("channel"),
        F.count(F.lit(1)).cast("int").alias("n_turns"),
        F.array_sort(F.collect_list(F.struct("turn_no", "role", "text"))).alias("turns"),
        F.min("sent_at").alias("started_at"),
        F.max("sent_at").alias("ended_at"),
        F.max("turn_no").alias("_max_turn"),
        F.count(F.when(F.col("turn_no") >= 0, F.lit(1))).alias("_n_in_range"))
    return g.select(
        "dialog_id", "channel", "n_turns", "turns", "started_at", "ended_at",
        (F.col("_max_turn") + 1 > F.col("_n_in_range")).alias("missing_turns"),
        _role_order_broken(F.col("turns")).alias("bad_role_order"))


def dialog_assembly(spark: SparkSession, base: str) -> DataFrame:
    """Ordered transcripts with missing-turn and role-order flags."""
    return assemble(kept_turns(read_table(spark, base, "dialog_turns")))


def dialog_redaction(spark: SparkSession, base: str) -> DataFrame:
    """Every kept turn with text, with personal data and secrets masked and the number of masks."""
    k = kept_turns(read_table(spark, base, "dialog_turns")).where(F.col("text").isNotNull())
    masked, counts = redact(F.col("text"))
    total = sum(counts.values(), F.lit(0))
    return k.select("dialog_id", "turn_no", masked.alias("text"), total.cast("int").alias("n_masked"))


def response_latencies(kept: DataFrame) -> DataFrame:
    """(dialog_id, latency_s) for each assistant turn whose previous kept turn is a user turn.

    The window sorts one dialog's kept turns; a dialog is a single conversation, so
    its size is that of one transcript, not of the table.
    """
    w = Window.partitionBy("dialog_id").orderBy("turn_no")
    k = kept.select("dialog_id", "role", "sent_at",
                    F.lag("role").over(w).alias("prev_role"), F.lag("sent_at").over(w).alias("prev_at"))
    r = k.where((F.col("role") == "assistant") & (F.col("prev_role") == "user"))
    lat = (F.unix_micros("sent_at") - F.unix_micros("prev_at")) / F.lit(1_000_000.0)
    return r.select("dialog_id", lat.alias("latency_s"))


def dialog_response_latency(spark: SparkSession, base: str) -> DataFrame:
    """Per dialog with responses: count, exact median and largest assistant response time in seconds."""
    lat = response_latencies(kept_turns(read_table(spark, base, "dialog_turns")))
    mx = lat.groupBy("dialog_id").agg(F.max("latency_s").alias("max_s"))
    med = exact_median(lat, ["dialog_id"], "latency_s", "median_s")
    return med.join(mx, "dialog_id").select(
        "dialog_id", F.col("n").cast("long").alias("n_responses"), F.col("median_s").cast("double"),
        F.col("max_s").cast("double"))


# Timestamps are written as UTC instants with microseconds, so they read back unchanged.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_jsonl(df: DataFrame, path: str) -> DataFrame:
    """Write transcripts as JSON Lines partitioned by channel, replacing earlier output; return them read back.

    Null fields are written as JSON null. The read-back row count must equal the
    source's, or the export raises.
    """
    spark = df.sparkSession
    (df.write.mode("overwrite").partitionBy("channel")
       .option("ignoreNullFields", "false").option("timestampFormat", JSON_TIMESTAMP_FORMAT)
       .option("compression", "none").json(path))
    back = (spark.read.schema(ASSEMBLY_SCHEMA).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)
            .select(*ASSEMBLY_SCHEMA.fieldNames()))
    written, expected = back.count(), df.count()
    if written != expected:
        raise RuntimeError(f"JSON Lines export at {path} holds {written} rows, expected {expected}")
    return back


def dialog_jsonl_export(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Export assembled transcripts to ``out`` (default: the job's work folder) and return them read back."""
    path = out or work_dir(spark, "dialog_jsonl_export", base) + "/transcripts"
    return export_jsonl(dialog_assembly(spark, base), path)


# Reference SQL (DuckDB) for the kept turns shared by the jobs below.
_KEPT_TURNS_SQL = """
SELECT dialog_id, turn_no, role, text, sent_at, channel FROM (
  SELECT *, row_number() OVER (PARTITION BY dialog_id, turn_no
                               ORDER BY sent_at DESC, text ASC NULLS LAST, role ASC NULLS FIRST) AS rn
  FROM (SELECT DISTINCT dialog_id, turn_no, lower(trim(role)) AS role, text, sent_at, channel
        FROM (SELECT DISTINCT * FROM dialog_turns) WHERE turn_no IS NOT NULL)
) WHERE rn = 1
"""

DIALOG_ASSEMBLY_SQL = f"""
WITH k AS ({_KEPT_TURNS_SQL}),
o AS (SELECT *, lag(role) OVER (PARTITION BY dialog_id ORDER BY turn_no) AS prev,
             row_number() OVER (PARTITION BY dialog_id ORDER BY turn_no) AS pos FROM k)
SELECT dialog_id, min(channel) AS channel, CAST(count(*) AS INT) AS n_turns,
       list({{'turn_no': turn_no, 'role': role, 'text': text}} ORDER BY turn_no) AS turns,
       min(sent_at) AS started_at, max(sent_at) AS ended_at,
       max(turn_no) + 1 > count(*) FILTER (WHERE turn_no >= 0) AS missing_turns,
       bool_or(coalesce(role NOT IN ('system', 'user', 'assistant'), false)
               OR coalesce(role = 'system' AND pos > 1, false)
               OR coalesce(role <> 'system' AND prev <> 'system' AND role = prev, false)) AS bad_role_order
FROM o GROUP BY dialog_id
"""

DIALOG_RESPONSE_LATENCY_SQL = f"""
WITH k AS ({_KEPT_TURNS_SQL}),
o AS (SELECT dialog_id, role, sent_at,
             lag(role) OVER (PARTITION BY dialog_id ORDER BY turn_no) AS prev_role,
             lag(sent_at) OVER (PARTITION BY dialog_id ORDER BY turn_no) AS prev_at FROM k),
r AS (SELECT dialog_id, (epoch_us(sent_at) - epoch_us(prev_at)) / 1e6 AS s
      FROM o WHERE role = 'assistant' AND prev_role = 'user')
SELECT dialog_id, count(*) AS n_responses, median(s) AS median_s, max(s) AS max_s FROM r GROUP BY dialog_id
"""
