import itertools
import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from weft.plans import crawl, latency
from weft.sources.tables import read_table


def times_by_day(spark, base):
    rows = (read_table(spark, base, "web_fetches").where("host is not null and fetched_at is not null").dropDuplicates(["fetch_id"])
            .select("host", crawl.utc_day("fetched_at").alias("day"), "fetch_ms").collect())
    times = defaultdict(lambda: defaultdict(list))
    for r in rows:
        times[r["host"]][r["day"]].append(r["fetch_ms"])
    return times


def check_percentiles(row, values):
    values = np.array(values)
    assert row["n"] == len(values)
    assert row["p50"] <= row["p90"] <= row["p99"]
    for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        assert values.min() <= row[name] <= values.max()
        assert (values < row[name]).sum() <= (q + 0.01) * len(values)
        assert (values <= row[name]).sum() >= (q - 0.01) * len(values)


def test_spans_when_fetches_arrive_in_runs(spark, scratch):
    """A third of the fetches comes late, and a part of the log is read a second time."""
    base, log = sf_dir("sf0.01"), read_table(spark, sf_dir("sf0.01"), "web_fetches")
    times = times_by_day(spark, base)
    for i, part in enumerate(("fetch_id % 3 > 0", "fetch_id % 3 < 2")):
        log.where(part).coalesce(1).write.parquet(f"{scratch}/data/web_fetches-{i}.parquet")
    files = f"{scratch}/data"
    latency.add_fetches(f"{scratch}/root", spark.read.parquet(f"{files}/web_fetches-0.parquet"), 0)
    latency.add_fetches(f"{scratch}/root", spark.read.parquet(f"{files}/web_fetches-1.parquet"), 1)
    latency.add_fetches(f"{scratch}/root", spark.read.parquet(f"{files}/web_fetches-1.parquet"), 1)  # again after a failure
    summaries = latency.daily_summaries(spark, f"{scratch}/root")
    assert summaries.count() == sum(len(days) for days in times.values())
    all_days = sorted({day for days in times.values() for day in days})
    first, last = all_days[len(all_days) // 4], all_days[len(all_days) // 2]
    found = latency.span_percentiles(summaries, str(first), str(last)).collect()
    wanted = {host: [t for day, ts in days.items() if first <= day <= last for t in ts] for host, days in times.items()}
    assert {r["host"] for r in found} == {host for host, ts in wanted.items() if ts}
    for r in found:
        check_percentiles(r, wanted[r["host"]])


def test_latency_sketches(spark, scratch):
    times = times_by_day(spark, sf_dir("sf0.01"))
    found = latency.latency_sketches(spark, sf_dir("sf0.01"), scratch).collect()
    assert len(found) == sum(len(days) for days in times.values())
    for r in found:
        check_percentiles(r, [t for day, ts in times[r["host"]].items() if timedelta(0) <= r["day"] - day < timedelta(30) for t in ts])


def test_best_cuts():
    """Against all ways to cut ten days."""
    rng = np.random.default_rng(4)
    for shift in (0, 0, 0.5, 1, 3):
        days = [rng.normal(shift * (i >= 4), 0.4, rng.integers(1, 9)) for i in range(10)]
        values = np.concatenate(days)

        def cost(cuts):
            edges = [0, *cuts, len(days)]
            parts = [np.concatenate(days[a:b]) for a, b in zip(edges, edges[1:])]
            return sum(((p - p.mean()) ** 2).sum() for p in parts) + 3 * values.var() * math.log(len(values)) * len(cuts)

        best = min(cost(c) for n in range(10) for c in itertools.combinations(range(1, 10), n))
        found = latency.cut_days(*(np.array([f(d) for d in days]) for f in (len, np.mean, lambda d: ((d - d.mean()) ** 2).sum())))
        assert found[0] == 0 and abs(cost(found[1:]) - best) < 1e-9


def test_shifts_of_made_up_hosts():
    def host(means, n=50, spread=5.0):
        days = [date(2024, 1, 1) + timedelta(i) for i in range(len(means))]
        return pd.DataFrame({"host": "h", "day": days, "n": n, "mean": means, "spread": spread})

    steady = latency.host_periods(host([5.0, 5.02, 4.99, 5.01] * 10))
    assert len(steady) == 1 and steady["n_fetches"].item() == 2000
    slower = latency.host_periods(host([5.0, 5.02] * 10 + [6.0, 6.01] * 10))
    assert list(slower["first_day"]) == [date(2024, 1, 1), date(2024, 1, 21)] and round(slower["ratio"].iloc[1], 1) == 2.7
    assert len(latency.host_periods(host([math.log(7)] * 9, spread=0.0))) == 1


def test_host_latency_shifts(spark):
    found = latency.host_latency_shifts(spark, sf_dir("sf0.01"))
    counted = crawl.valid_fetches(spark, sf_dir("sf0.01")).where("host is not null and status is not null")
    assert found.agg(F.sum("n_fetches")).first()[0] == counted.count()
    assert found.where("ratio is null").count() == counted.select("host").distinct().count()
