import os
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests.conftest import sf_dir
from weft.streaming.stalled import stalled_urls_stream


def expected(path):
    """Tasks without an outcome, from the rows in the order of the file."""
    newest, events = None, {}
    for r in pq.read_table(path).to_pylist():
        if newest is None or r["at"] >= newest - timedelta(hours=6):
            events[r["event_id"]] = r
        newest = max(newest or r["at"], r["at"])
    outcomes = {}
    for r in events.values():
        if r["kind"] in ("fetched", "failed") and None not in (r["worker"], r["attempt"]):
            outcomes.setdefault((r["url"], r["worker"], r["attempt"]), []).append(r["at"])
    return sorted(r["event_id"] for r in events.values() if r["kind"] == "queued" and r["at"] < newest - timedelta(hours=7)
                  and not any(timedelta(0) <= at - r["at"] <= timedelta(hours=1) for at in outcomes.get((r["url"], r["worker"], r["attempt"]), [])))


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_whole_log(spark, data):
    found = sorted(r["queued_id"] for r in stalled_urls_stream(spark, sf_dir(data)).collect())
    assert found == expected(f"{sf_dir(data)}/frontier_events.parquet")
    assert found or data == "odd"


def test_log_that_arrives_in_parts(spark, scratch):
    log = pq.read_table(f"{sf_dir('sf0.01')}/frontier_events.parquet")
    step, seen = -(-log.num_rows // 4), []
    for i in range(4):
        pq.write_table(log.slice(i * step, step), os.path.join(scratch, f"frontier_events-{i}.parquet"))
        found = [r["queued_id"] for r in stalled_urls_stream(spark, scratch).collect()]
        assert len(found) == len(set(found)) >= len(seen) and set(seen) <= set(found)
        seen = found
    assert sorted(seen) == expected(f"{sf_dir('sf0.01')}/frontier_events.parquet")
