import pytest

from tests.conftest import sf_dir
from tests.oracle import assert_same
from weft.plans import events

CASES = [
    (events.event_windows, events.EVENT_WINDOWS_SQL),
    (events.event_sessions, events.EVENT_SESSIONS_SQL),
    (events.event_funnel, events.EVENT_FUNNEL_SQL),
    (events.event_props_flatten, events.EVENT_PROPS_FLATTEN_SQL),
    (events.event_running_totals, events.EVENT_RUNNING_TOTALS_SQL),
    (events.purchase_last_view, events.PURCHASE_LAST_VIEW_SQL),
    (events.weekly_retention, events.WEEKLY_RETENTION_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_events_match_sql(spark, job, sql, data):
    assert_same(job(spark, sf_dir(data)), sf_dir(data), sql)


def test_sessions_split_at_exactly_thirty_minutes(spark, scratch):
    import datetime as dt
    from pyspark.sql import functions as F
    t0 = dt.datetime(2024, 1, 1, 10, 0)
    rows = [(1, t0, 7, "view", 1.0, None), (2, t0 + dt.timedelta(minutes=29, seconds=59), 7, "view", None, None),
            (3, t0 + dt.timedelta(minutes=59, seconds=59), 7, "click", 2.0, None),
            (3, t0 + dt.timedelta(minutes=59, seconds=59), 7, "click", 2.0, None)]
    df = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string")
    df.write.mode("overwrite").parquet(scratch + "/events.parquet")
    out = events.event_sessions(spark, scratch).collect()
    assert sorted(r["n_events"] for r in out) == [2, 2]
