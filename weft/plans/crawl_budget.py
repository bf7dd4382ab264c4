"""How much each host's throttle rules allow, day by day, against what was fetched."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators.intervals import in_effect
from weft.plans.crawl import CANONICAL_FETCHES_SQL, policies, utc_day, valid_fetches

DAY_US = 86_400_000_000


def throttled_time(rules: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """``host, day, pieces``: when a throttle rule with a rate was in effect, and that rate, as ``value``.

    Times are microseconds since 1970. ``rules`` are host rules with ``rule_host``; only those for whole
    hosts count. Of overlapping ones the latest start wins, then the smallest id, as in the lookup of
    the rule for a fetch. Rules are cut at midnight, so the rules of one host are swept a day at a time.
    Of those that cover a whole day only the first in precedence can matter, and no other is gathered.
    """
    first, last = (F.unix_date(F.lit(d)).cast("long") for d in (first_day, last_day))
    rate = F.when(F.col("action") == "throttle", F.col("max_rps"))
    whole = rules.where(F.col("path_prefix").isNull() & F.col("rule_host").isNotNull()).select(
        F.col("rule_host").alias("host"), F.unix_micros("effective_from").alias("since"),
        F.coalesce(F.unix_micros("effective_to"), (last + 1) * DAY_US).alias("until"), F.col("policy_id").alias("id"), rate.alias("value"))
    from_day = F.greatest(F.floor(F.col("since") / DAY_US), first)
    to_day = F.least(F.floor((F.col("until") - 1) / DAY_US), last)
    daily = (whole.where((F.col("since") < F.col("until")) & (from_day <= to_day))
             .withColumn("day", F.explode(F.sequence(from_day, to_day)))
             .withColumns({"start": F.greatest("since", F.col("day") * DAY_US), "end": F.least("until", (F.col("day") + 1) * DAY_US)}))
    rule = F.struct("start", "end", "since", "id", "value")
    all_day = F.col("end") - F.col("start") == DAY_US
    best = F.max(F.when(all_day, F.struct("since", (-F.col("id")).alias("minus_id"), rule.alias("rule"))))["rule"]
    gathered = daily.groupBy("host", "day").agg(F.collect_set(F.when(~all_day, rule)).alias("parts"), best.alias("best"))
    pieces = in_effect(F.array_compact(F.concat("parts", F.array("best"))))
    return (gathered.select("host", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), pieces.alias("pieces"))
            .where(F.size("pieces") > 0))


def host_crawl_budget(spark: SparkSession, base: str) -> DataFrame:
    """Per host and day: throttled seconds, fetches that the rules allowed in them, and fetches made.

    Days are all those of the fetch log; hosts that were never fetched count too.
    """
    fetched = valid_fetches(spark, base).select("host", utc_day("fetched_at").alias("day"), F.unix_micros("fetched_at").alias("at"))
    first_day, last_day = fetched.agg(F.min("day"), F.max("day")).first()
    rules = policies(spark, base)
    if first_day is None:  # without fetches there are no days
        first_day = last_day = date(1970, 1, 1)
        rules = rules.limit(0)
    throttled = throttled_time(rules, first_day, last_day)
    inside = F.exists("pieces", lambda p: (p["start"] <= F.col("at")) & (F.col("at") < p["end"]))
    made = fetched.join(throttled, ["host", "day"]).where(inside).groupBy("host", "day").agg(F.count("*").alias("n_fetches"))

    def total(weight: Callable[[Column], Column]) -> Column:
        return F.aggregate("pieces", F.lit(0.0), lambda s, p: s + weight(p) * ((p["end"] - p["start"]) / 1e6))

    return throttled.join(made, ["host", "day"], "left").select(
        "host", "day", total(lambda p: F.lit(1.0)).alias("throttled_s"), total(lambda p: p["value"]).alias("n_allowed"),
        F.coalesce("n_fetches", F.lit(0)).cast("long").alias("n_fetches"))


# Reference SQL (DuckDB): the winning rule is looked up for every stretch between two bounds of a host.
HOST_CRAWL_BUDGET_SQL = f"""
WITH {CANONICAL_FETCHES_SQL},
valid AS (SELECT host, fetched_at FROM canon WHERE fetched_at IS NOT NULL AND canonical_url IS NOT NULL
          AND (status IS NULL OR status BETWEEN 100 AND 599)),
days AS (SELECT unnest(generate_series(min(date_trunc('day', fetched_at)), max(date_trunc('day', fetched_at)), INTERVAL 1 DAY)) AS d FROM valid),
last AS (SELECT max(d) + INTERVAL 1 DAY AS t FROM days),
rule AS (SELECT policy_id, lower(trim(host)) AS h, action, max_rps, effective_from AS f, coalesce(effective_to, t) AS e
         FROM host_policies, last WHERE path_prefix IS NULL),
bound AS (SELECT h, f AS t FROM rule UNION SELECT h, e FROM rule UNION SELECT h, d FROM (SELECT DISTINCT h FROM rule), days
          UNION SELECT h, t FROM (SELECT DISTINCT h FROM rule), last),
piece AS (SELECT h, t, lead(t) OVER (PARTITION BY h ORDER BY t) AS u FROM bound),
won AS (SELECT p.h, p.t, p.u, arg_max(r.policy_id, (r.f, -r.policy_id)) AS policy_id
        FROM piece p JOIN rule r ON p.h = r.h AND r.f <= p.t AND p.t < r.e WHERE p.u IS NOT NULL GROUP BY ALL),
slow AS (SELECT w.h, w.t, w.u, r.max_rps, CAST(w.t AS DATE) AS day, epoch_us(w.u) - epoch_us(w.t) AS us
         FROM won w JOIN rule r USING (policy_id), last
         WHERE r.action = 'throttle' AND r.max_rps IS NOT NULL AND w.t >= (SELECT min(d) FROM days) AND w.t < last.t),
made AS (SELECT s.h, s.day, count(*) AS n FROM slow s JOIN valid v ON v.host = s.h AND s.t <= v.fetched_at AND v.fetched_at < s.u GROUP BY ALL)
SELECT s.h AS host, s.day, sum(us) / 1e6 AS throttled_s, sum(us / 1e6 * max_rps) AS n_allowed, coalesce(any_value(m.n), 0) AS n_fetches
FROM slow s LEFT JOIN made m ON m.h = s.h AND m.day = s.day GROUP BY s.h, s.day
"""
