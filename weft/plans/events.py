"""Batch analytics over the ``events`` table (timestamps are TIMESTAMP_NTZ wall times).

Per-user jobs partition by ``user_id``; aggregations combine map-side first. Time
windows are counted per 15-minute bucket before being widened to hourly windows,
so the shuffle carries one row per bucket and type instead of four per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.functions.json_text import json_object
from weft.functions.timeutil import ntz_micros
from weft.sources.tables import read_table

_DAY_US = 86_400_000_000


def _events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "events")


def _user_events(spark: SparkSession, base: str) -> DataFrame:
    """Rows with a user and a timestamp; repeated rows are events of their own."""
    return _events(spark, base).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())


EVENT_WINDOWS_SQL = """
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, event_type,
       COUNT(*) AS n_events, SUM(value) AS sum_value
FROM (SELECT e.*, time_bucket(INTERVAL 15 MINUTE, ts, TIMESTAMP '1970-01-01') - to_minutes(CAST(15 * k AS BIGINT)) AS ws
      FROM events e, (SELECT unnest([0, 1, 2, 3]) AS k) w WHERE ts IS NOT NULL)
GROUP BY ws, event_type
"""


def event_windows(spark: SparkSession, base: str) -> DataFrame:
    """Sliding one-hour windows every 15 minutes: event count and value sum per event type."""
    e = _events(spark, base).where(F.col("ts").isNotNull())
    buckets = (e.groupBy(F.window("ts", "15 minutes").start.alias("b"), "event_type")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("v")))
    spread = buckets.select(
        F.explode(F.array(*[F.col("b") - F.make_dt_interval(mins=F.lit(15 * k)) for k in range(4)])).alias("window_start"),
        "event_type", "n", "v")
    return (spread.groupBy("window_start", "event_type")
            .agg(F.sum("n").alias("n_events"), F.sum("v").alias("sum_value"))
            .select("window_start", (F.col("window_start") + F.make_dt_interval(hours=F.lit(1))).alias("window_end"),
                    "event_type", "n_events", "sum_value"))


EVENT_SESSIONS_SQL = """
WITH d AS (SELECT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, CASE WHEN LAG(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
                       OR ts - LAG(ts) OVER (PARTITION BY user_id ORDER BY ts) >= INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS brk FROM d),
s AS (SELECT *, SUM(brk) OVER (PARTITION BY user_id ORDER BY ts, brk DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS n_events,
       COUNT(DISTINCT event_type) AS n_types
FROM s GROUP BY user_id, sid
"""


def event_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Per-user sessions: a gap of 30 minutes or more since the previous event starts a new one."""
    e = _user_events(spark, base)
    # A session window stays open while the next event is at most `gap` after the last one;
    # a gap one microsecond short of 30 minutes makes a gap of exactly 30 minutes split.
    gap = "29 minutes 59 seconds 999 milliseconds 999 microseconds"
    return (e.groupBy("user_id", F.session_window("ts", gap).alias("s"))
            .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                 F.count(F.lit(1)).alias("n_events"), F.count_distinct("event_type").alias("n_types"))
            .select("user_id", "session_start", "session_end", "n_events", "n_types"))


EVENT_FUNNEL_SQL = """
WITH e AS (SELECT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT user_id, MIN(ts) AS t1 FROM e WHERE event_type = 'signup' GROUP BY user_id),
v AS (SELECT s.user_id, MIN(e.ts) AS t2 FROM s JOIN e ON e.user_id = s.user_id AND e.event_type = 'view' AND e.ts > s.t1 GROUP BY s.user_id),
p AS (SELECT v.user_id FROM v JOIN e ON e.user_id = v.user_id AND e.event_type = 'purchase' AND e.ts > v.t2 GROUP BY v.user_id)
SELECT 1 AS step, 'signup' AS event_type, (SELECT COUNT(*) FROM s) AS n_users
UNION ALL SELECT 2, 'view', (SELECT COUNT(*) FROM v)
UNION ALL SELECT 3, 'purchase', (SELECT COUNT(*) FROM p)
"""


def event_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Users reaching signup, then a view after their first signup, then a purchase after that view."""
    e = _events(spark, base).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        "user_id", "event_type", "ts")
    s = e.where(F.col("event_type") == "signup").groupBy("user_id").agg(F.min("ts").alias("t1"))
    v = (e.where(F.col("event_type") == "view").join(s, "user_id").where(F.col("ts") > F.col("t1"))
         .groupBy("user_id").agg(F.min("ts").alias("t2")))
    p = (e.where(F.col("event_type") == "purchase").join(v, "user_id").where(F.col("ts") > F.col("t2"))
         .select("user_id").distinct())
    steps = (s.select(F.lit(1).alias("step"), F.lit("signup").alias("event_type"), "user_id")
             .unionByName(v.select(F.lit(2).alias("step"), F.lit("view").alias("event_type"), "user_id"))
             .unionByName(p.select(F.lit(3).alias("step"), F.lit("purchase").alias("event_type"), "user_id")))
    names = spark.createDataFrame([(1, "signup"), (2, "view"), (3, "purchase")], "step int, event_type string")
    counts = steps.groupBy("step").agg(F.count(F.lit(1)).alias("n_users"))
    return (F.broadcast(names).join(counts, "step", "left")
            .select(F.col("step").cast("int"), "event_type",
                    F.coalesce(F.col("n_users"), F.lit(0)).cast("long").alias("n_users")))


EVENT_PROPS_FLATTEN_SQL = """
SELECT event_id,
       CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT' AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(props, '$.k') AS BIGINT) END AS k,
       COALESCE(json_valid(props) AND json_type(props) = 'OBJECT', FALSE) AS props_ok
FROM events
"""


def event_props_flatten(spark: SparkSession, base: str) -> DataFrame:
    """Typed ``k`` from each event's JSON properties, and whether the text is a JSON object."""
    e = _events(spark, base)
    v = json_object(F.col("props"))
    ok = v.isNotNull()
    is_integer = F.schema_of_variant(F.try_variant_get(v, "$.k", "variant")) == "BIGINT"
    k = F.when(is_integer, F.try_variant_get(v, "$.k", "bigint"))
    return e.select("event_id", F.when(ok, k).alias("k"), ok.alias("props_ok"))


EVENT_RUNNING_TOTALS_SQL = """
WITH d AS (SELECT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT event_id, user_id, ts,
       CAST(ROW_NUMBER() OVER w AS INTEGER) AS seq,
       SUM(COALESCE(value, 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_value,
       SUM(COALESCE(value, 0)) OVER (PARTITION BY user_id ORDER BY epoch_us(ts)
                                     RANGE BETWEEN 604799999999 PRECEDING AND CURRENT ROW) AS value_7d,
       (epoch_us(ts) - epoch_us(LAG(ts) OVER w)) / 1000000.0 AS gap_s
FROM d
WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id NULLS FIRST, event_type NULLS FIRST,
             value NULLS FIRST, props NULLS FIRST)
"""


def event_running_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per-user event sequence with running and trailing seven-day value totals and gaps."""
    e = _user_events(spark, base).withColumn("_us", ntz_micros("ts"))
    w = Window.partitionBy("user_id").orderBy("ts", "event_id", "event_type", "value", "props")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    week = Window.partitionBy("user_id").orderBy("_us").rangeBetween(-7 * _DAY_US + 1, 0)
    v = F.coalesce(F.col("value"), F.lit(0.0))
    return e.select("event_id", "user_id", "ts",
                    F.row_number().over(w).cast("int").alias("seq"),
                    F.sum(v).over(run).alias("running_value"),
                    F.sum(v).over(week).alias("value_7d"),
                    ((F.col("_us") - F.lag("_us").over(w)) / 1_000_000.0).alias("gap_s"))


PURCHASE_LAST_VIEW_SQL = """
WITH e AS (SELECT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
p AS (SELECT ROW_NUMBER() OVER () AS rid, event_id, user_id, ts FROM e WHERE event_type = 'purchase'),
m AS (SELECT p.rid, MAX({'t': v.ts, 'i': v.event_id}) AS best
      FROM p JOIN e v ON v.user_id = p.user_id AND v.event_type = 'view' AND v.ts <= p.ts GROUP BY p.rid)
SELECT p.event_id AS purchase_id, p.user_id, p.ts AS purchase_ts, m.best.i AS view_id, m.best.t AS view_ts
FROM p LEFT JOIN m ON p.rid = m.rid
"""


def purchase_last_view(spark: SparkSession, base: str) -> DataFrame:
    """As-of join: for each purchase, the same user's latest view at or before it.

    Views and purchases of a user are merged into one time-ordered stream (views
    before purchases at equal times, larger view id later) and each purchase takes
    the last view seen so far.
    """
    e = _events(spark, base).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    views = e.where(F.col("event_type") == "view").select(
        "user_id", "ts", F.lit(0).alias("_kind"), F.col("event_id").alias("_id"),
        F.struct(F.col("event_id").alias("view_id"), F.col("ts").alias("view_ts")).alias("_view"))
    buys = e.where(F.col("event_type") == "purchase").select(
        "user_id", "ts", F.lit(1).alias("_kind"), F.col("event_id").alias("_id"),
        F.lit(None).cast("struct<view_id:bigint,view_ts:timestamp_ntz>").alias("_view"))
    w = (Window.partitionBy("user_id").orderBy("ts", "_kind", "_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = views.unionByName(buys).withColumn("_last", F.last("_view", ignorenulls=True).over(w))
    return merged.where(F.col("_kind") == 1).select(
        F.col("_id").alias("purchase_id"), "user_id", F.col("ts").alias("purchase_ts"),
        F.col("_last.view_id").alias("view_id"), F.col("_last.view_ts").alias("view_ts"))


WEEKLY_RETENTION_SQL = """
WITH e AS (SELECT user_id, CAST(date_trunc('week', ts) AS DATE) AS wk FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT user_id, MIN(wk) AS cohort FROM e GROUP BY user_id),
sizes AS (SELECT cohort, COUNT(*) AS cohort_size FROM c GROUP BY cohort),
last AS (SELECT MAX(wk) AS lw FROM e),
grid AS (SELECT cohort, cohort_size, CAST(unnest(range(0, CAST(date_diff('day', cohort, lw) / 7 AS BIGINT) + 1)) AS INTEGER) AS week_offset FROM sizes, last),
act AS (SELECT c.cohort, CAST(date_diff('day', c.cohort, e.wk) / 7 AS INTEGER) AS week_offset, COUNT(DISTINCT e.user_id) AS n
        FROM (SELECT DISTINCT user_id, wk FROM e) e JOIN c USING (user_id) GROUP BY 1, 2)
SELECT g.cohort AS cohort_week, g.week_offset, g.cohort_size, COALESCE(a.n, 0) AS n_active
FROM grid g LEFT JOIN act a ON a.cohort = g.cohort AND a.week_offset = g.week_offset
"""


def weekly_retention(spark: SparkSession, base: str) -> DataFrame:
    """Users of each first-activity week cohort active in each later week (Monday weeks)."""
    e = (_events(spark, base).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
         .select("user_id", F.to_date(F.date_trunc("week", "ts")).alias("wk")).distinct())
    cohorts = e.groupBy("user_id").agg(F.min("wk").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    last_week = e.agg(F.max("wk")).first()[0]
    active = (e.join(cohorts, "user_id")
              .select("cohort", (F.datediff("wk", "cohort") / 7).cast("int").alias("week_offset"))
              .groupBy("cohort", "week_offset").agg(F.count(F.lit(1)).alias("n_active")))
    if last_week is None:
        grid = sizes.select("cohort", "cohort_size", F.lit(0).alias("week_offset")).limit(0)
    else:
        span = (F.datediff(F.lit(last_week), F.col("cohort")) / 7).cast("int")
        grid = sizes.select("cohort", "cohort_size", F.explode(F.sequence(F.lit(0), span)).alias("week_offset"))
    return (grid.join(active, ["cohort", "week_offset"], "left")
            .select(F.col("cohort").alias("cohort_week"), F.col("week_offset").cast("int"),
                    F.col("cohort_size").cast("long"), F.coalesce(F.col("n_active"), F.lit(0)).cast("long").alias("n_active")))
