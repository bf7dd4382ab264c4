import random
from datetime import datetime, timedelta

import pytest

from tests.conftest import sf_dir
from tests.oracle import assert_same
from weft.operators.intervals import sweep
from weft.plans import crawl_budget
from weft.sources.tables import schema_of


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_matches_sql(spark, data):
    assert_same(crawl_budget.host_crawl_budget(spark, sf_dir(data)), sf_dir(data), crawl_budget.HOST_CRAWL_BUDGET_SQL)


def test_sweep_matches_a_count_of_every_instant():
    rng = random.Random(2)
    for _ in range(300):
        rules = [{"start": (s := rng.randrange(20)), "end": s + rng.randrange(12), "since": rng.choice([s, s - 3]), "id": i, "value": rng.choice([None, 1.0, 2.0])}
                 for i in range(rng.randrange(8))]
        found = {t: value for start, end, value in sweep(rules) for t in range(start, end)}
        for t in range(35):
            active = [r for r in rules if r["start"] <= t < r["end"]]
            assert found.get(t) == (max(active, key=lambda r: (r["since"], -r["id"]))["value"] if active else None)


def test_seconds_of_small_rules(spark, scratch):
    start = datetime(2026, 1, 1, 23, 59, 50)
    rng = random.Random(4)

    def at(second):
        return start + timedelta(seconds=second)

    rules = [(i, " H.test" if i % 2 else "h.test", rng.choice(["throttle", "allow"]), rng.choice([None, None, "/p"]), at(s := rng.randrange(-5, 20)),
              rng.choice([None, at(s + rng.randrange(-2, 12))]), rng.choice([None, 0.5, 2.0])) for i in range(12)]
    fetches = [(i, "c", "http://h.test/p", "h.test", at(i), at(i), 200, None, 1, None, None, None) for i in range(25)]
    spark.createDataFrame(rules, schema_of("host_policies")).write.parquet(f"{scratch}/host_policies.parquet")
    spark.createDataFrame(fetches, schema_of("web_fetches")).write.parquet(f"{scratch}/web_fetches.parquet")
    want = {}
    for second in range(-86390, 86410):
        active = [r for r in rules if r[3] is None and r[4] <= at(second) and (r[5] is None or at(second) < r[5])]
        rule = max(active, key=lambda r: (r[4], -r[0]), default=None)
        if rule and rule[2] == "throttle" and rule[6] is not None:
            seconds, allowed, made = want.get(at(second).date(), (0, 0, 0))
            want[at(second).date()] = (seconds + 1, allowed + rule[6], made + (0 <= second < 25))
    found = crawl_budget.host_crawl_budget(spark, scratch).collect()
    assert {r["day"]: tuple(r)[2:] for r in found} == want and {r["host"] for r in found} <= {"h.test"} and want
