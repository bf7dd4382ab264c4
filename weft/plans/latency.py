"""Fetch times per host over long spans: percentiles from stored daily summaries, and lasting changes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.plans.crawl import utc_day, valid_fetches
from weft.session import cut_lineage, work_dir
from weft.sources.tables import read_stream
from weft.streaming.jobs import run_batches, stored, write_batch

# Size of a quantile sketch. Ranks are then wrong by about 0.3% of a span's fetches, whatever their number.
SKETCH_SIZE = 1000
SPAN_DAYS = 30
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
SEEN_SCHEMA = T.StructType([T.StructField("fetch_id", T.LongType()), T.StructField("day", T.DateType())])
SUMMARY_SCHEMA = T.StructType([T.StructField("host", T.StringType()), T.StructField("n", T.LongType()),
                               T.StructField("sketch", T.BinaryType()), T.StructField("day", T.DateType())])
# Weight of a further cut against the spread that it removes, see ``cut_days``.
CUT_WEIGHT = 3


def add_fetches(root: str, fetches: DataFrame, batch_id: int) -> None:
    """Take a batch of fetches into the summaries below ``root``.

    A replayed fetch has the day of the first one, so only ids of the days at hand are looked up, and only
    summaries of hosts and days with new fetches are written again.
    """
    spark = fetches.sparkSession
    rows = fetches.where(F.col("host").isNotNull() & F.col("fetched_at").isNotNull()).select(
        "fetch_id", "host", utc_day("fetched_at").alias("day"), F.col("fetch_ms").cast("long").alias("ms"))
    rows = cut_lineage(rows.dropDuplicates(["fetch_id"]))
    at_hand = F.col("day").isin([r["day"] for r in rows.select("day").distinct().collect()])
    seen = stored(spark, f"{root}/seen", SEEN_SCHEMA, before=batch_id).where(at_hand)
    new = cut_lineage(rows.join(seen, ["day", "fetch_id"], "left_anti"))
    write_batch(new.select("fetch_id", "day").hint("rebalance", "day"), batch_id, f"{root}/seen", "day")
    added = cut_lineage(new.groupBy("host", "day").agg(F.count("*").alias("n"), F.kll_sketch_agg_bigint("ms", SKETCH_SIZE).alias("sketch")))
    before = daily_summaries(spark, root, batch_id).where(at_hand).join(added.select("host", "day"), ["host", "day"], "left_semi")
    merged = added.unionByName(before).groupBy("host", "day").agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    write_batch(merged.hint("rebalance", "day"), batch_id, f"{root}/summaries", "day")


def daily_summaries(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """``host, day, n, sketch``: the current summary of each host and day, which is the one of most fetches."""
    versions = stored(spark, f"{root}/summaries", SUMMARY_SCHEMA, before)
    return versions.groupBy("host", "day").agg(F.max("n").alias("n"), F.max_by("sketch", "n").alias("sketch"))


def percentile_columns(sketch: str = "sketch") -> list:
    return [F.kll_sketch_get_quantile_bigint(sketch, F.lit(q)).cast("double").alias(name) for name, q in PERCENTILES.items()]


def span_percentiles(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """``host, n, p50, p90, p99`` of the fetches of any span of days, both ends included."""
    span = summaries.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    merged = span.groupBy("host").agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select("host", "n", *percentile_columns())


def latency_sketches(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Per host and day with fetches: number and percentiles of fetch times of the 30 days up to it.

    ``root`` is the folder of the daily summaries and of the record of what has been read.
    """
    root = root or work_dir(spark, "latency_sketches", base)
    run_batches(read_stream(spark, base, "web_fetches"), lambda batch, batch_id: add_fetches(root, batch, batch_id), root)
    span = Window.partitionBy("host").orderBy(F.unix_date("day")).rangeBetween(1 - SPAN_DAYS, 0)
    spans = daily_summaries(spark, root).select("host", "day", F.sum("n").over(span).alias("n"),
                                                F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).over(span).alias("sketch"))
    return spans.select("host", "day", "n", *percentile_columns())


def cut_days(n: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> list[int]:
    """Starts of the periods into which a series of days is best cut.

    Per day, ``n`` values have the ``mean`` and the sum ``spread`` of squared deviations from it. Each cut
    must remove more of the squared deviations than ``CUT_WEIGHT`` times the variance and the logarithm of
    the number of values. The best cuts up to a day follow from those up to the days before it.
    """
    total = n.sum()
    shifted = mean - (n * mean).sum() / total
    variance = (spread.sum() + (n * shifted ** 2).sum()) / total
    if variance <= 1e-24:
        return [0]
    price = CUT_WEIGHT * variance * np.log(total)
    count, first, second = (np.concatenate([[0.0], np.cumsum(x)]) for x in (n, n * shifted, n * shifted ** 2))
    best, start = np.zeros(len(n) + 1), np.zeros(len(n) + 1, dtype=int)
    best[0] = -price
    for end in range(1, len(n) + 1):
        within = second[end] - second[:end] - (first[end] - first[:end]) ** 2 / (count[end] - count[:end])
        costs = best[:end] + within + price
        start[end] = np.argmin(costs)
        best[end] = costs[start[end]]
    starts, end = [], len(n)
    while end:
        end = start[end]
        starts.append(int(end))
    return starts[::-1]


def host_periods(days: pd.DataFrame) -> pd.DataFrame:
    """Periods of one host from its days."""
    days = days.sort_values("day")
    starts = cut_days(*(days[c].to_numpy(dtype=float) for c in ("n", "mean", "spread")))
    period = np.searchsorted(starts, np.arange(len(days)), side="right")
    groups = days.assign(total=days["n"] * days["mean"]).groupby(period)
    found = groups.agg(host=("host", "first"), first_day=("day", "first"), last_day=("day", "last"), n_fetches=("n", "sum"), total=("total", "sum"))
    found["typical_ms"] = np.exp(found["total"] / found["n_fetches"])
    found["ratio"] = found["typical_ms"] / found["typical_ms"].shift()
    return found.drop(columns="total")


def host_latency_shifts(spark: SparkSession, base: str) -> DataFrame:
    """Periods in which each host's fetch times stay alike, with the typical time and its ratio to the period before.

    Fetches are summed up per day first, so a task holds one row per day of a host, however busy it is.
    """
    y = F.log(F.greatest(F.col("fetch_ms"), F.lit(1)).cast("double"))
    fetches = valid_fetches(spark, base).where(F.col("host").isNotNull() & F.col("status").isNotNull())
    days = fetches.groupBy("host", utc_day("fetched_at").alias("day")).agg(
        F.count("*").alias("n"), F.avg(y).alias("mean"), (F.var_pop(y) * F.count("*")).alias("spread"))
    return days.groupBy("host").applyInPandas(
        host_periods, "host string, first_day date, last_day date, n_fetches long, typical_ms double, ratio double")
