"""Reports over the fetch log, records and dialogs, against plain counts of the same rows."""

import json
import re
from collections import defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from weft.plans import corpus, crawl, dialogs, ratings, records
from weft.sources.tables import read_table


@pytest.fixture(params=["sf0.01", "odd"])
def base(request):
    return sf_dir(request.param)


def test_headers_flatten(spark, base):
    found = {r["fetch_id"]: r for r in crawl.headers_flatten(spark, base).collect()}
    given = dict(map(tuple, crawl.fetches(spark, base).where("headers is not null").select("fetch_id", "headers").collect()))
    assert set(found) == set(given)
    for fetch_id, text in given.items():
        row = found[fetch_id]
        try:
            headers = json.loads(text)
        except ValueError:
            headers = None
        if not isinstance(headers, dict):
            assert not row["parse_ok"] and all(v is None for v in tuple(row)[2:])
            continue
        assert row["parse_ok"] and row["server"] == headers.get("server")
        language = headers.get("content-language")
        assert row["content_language"] == (language and language.lower().strip(" "))
        assert row["max_age"] == (headers.get("cache") or {}).get("max-age")
        assert row["noindex"] == ("noindex" in (headers.get("x-robots-tag") or "").lower())


def test_last_modified(spark):
    times = {"Sat, 27 Dec 2025 10:00:00 GMT": datetime(2025, 12, 27, 10, tzinfo=timezone.utc).timestamp(), "yesterday": None, "Sat, 99 Dec 2025 10:00:00 GMT": None}
    frame = spark.createDataFrame([(t, json.dumps({"last-modified": t})) for t in times], "t string, headers string")
    found = frame.select("t", F.unix_seconds(crawl.parse_headers(F.col("headers"))["last_modified"])).collect()
    assert dict(map(tuple, found)) == times


def test_distinct_urls_approx(spark, base):
    exact = {r["canonical_host"]: r["n_urls"] for r in crawl.host_url_counts(spark, base).collect()}
    found = {r["canonical_host"]: r["n_urls_est"] for r in crawl.distinct_urls_approx(spark, base).collect()}
    assert set(found) == set(exact) and all(abs(found[h] - n) <= max(1, 0.05 * n) for h, n in exact.items())


def test_fetch_latency_quantiles(spark, base):
    times = defaultdict(list)
    for host, ms in crawl.fetches(spark, base).where("host is not null").select("host", "fetch_ms").collect():
        times[host].append(ms)
    found = crawl.fetch_latency_quantiles(spark, base).collect()
    assert {r["host"]: r["n"] for r in found} == {h: len(v) for h, v in times.items()}
    for r in found:
        values = times[r["host"]]
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert sum(v < r[name] for v in values) <= (q + 0.001) * len(values)
            assert sum(v <= r[name] for v in values) >= (q - 0.001) * len(values)


def test_fetch_profile(spark, base):
    log = read_table(spark, base, "web_fetches").drop("html").toPandas()
    found = {r["column_name"]: r for r in crawl.fetch_profile(spark, base).collect()}
    for name in log.columns:
        assert (found[name]["n_rows"], found[name]["n_null"]) == (len(log), log[name].isna().sum())
        assert abs(found[name]["n_distinct_est"] - log[name].nunique()) <= max(1, 0.05 * log[name].nunique())


def test_snapshot_diff(spark, base):
    rows = {tuple(r) for r in read_table(spark, base, "text_records").select(
        "record_id", "version", F.unix_micros("updated_at"), "text", "is_deleted").collect()}
    times = sorted(r[2] for r in rows if r[2] is not None)
    cuts = times[len(times) // 3], times[len(times) * 2 // 3]
    states = []
    for cut in cuts:
        last = {}
        for r in sorted((r for r in rows if r[2] is not None and r[2] <= cut), key=lambda r: (-r[1], -r[2], r[3] is None, r[3] or "")):
            last.setdefault(r[0], r)
        states.append({i: (r[1], r[3]) for i, r in last.items() if not r[4]})
    wanted = set()
    for i in states[0].keys() | states[1].keys():
        a, b = (s.get(i) for s in states)
        if a != b:
            wanted.add((i, "added" if a is None else "removed" if b is None else "changed", a and a[0], b and b[0]))
    t1, t2 = (datetime.fromtimestamp(c // 10 ** 6, timezone.utc).replace(microsecond=c % 10 ** 6) for c in cuts)
    assert wanted and {tuple(r) for r in records.snapshot_diff(spark, base, t1, t2).collect()} == wanted


def test_dialog_redaction(spark, base):
    turns = dialogs.kept_turns(read_table(spark, base, "dialog_turns")).where("text is not null")
    given = {(r["dialog_id"], r["turn_no"]): r["text"] for r in turns.collect()}
    found = dialogs.dialog_redaction(spark, base).collect()
    assert {(r["dialog_id"], r["turn_no"]) for r in found} == set(given) and len(found) == len(given)
    assert any(r["n_masked"] for r in found)
    assert all((r["text"] == given[r["dialog_id"], r["turn_no"]]) == (r["n_masked"] == 0) for r in found)


def test_corpus_build(spark, scratch):
    """What the corpus must not hold, however it was prepared."""
    base = sf_dir("sf0.01")
    corpus.corpus_build(spark, base, scratch + "/corpus")
    built = spark.read.parquet(scratch + "/corpus").collect()
    ids = {r["record_id"] for r in built}
    assert len(built) == len(ids) == len({r["text"] for r in built}) > 0
    assert ids <= {r["record_id"] for r in records.texts(spark, base).select("record_id").collect()}
    assert {r["split"] for r in built} <= {"train", "valid", "test"}
    labels = ratings.label_consensus(spark, base).where("quality_label = 0 or toxic_label = 1")
    assert not ids & {r["record_id"] for r in labels.collect()}

    def runs(text):
        ws = re.findall(r"[^\W_]+", text.lower())
        return {tuple(ws[i:i + 8]) for i in range(len(ws) - 7)}

    items = set().union(*(runs(r["text"]) for r in read_table(spark, base, "eval_items").collect()))
    assert not any(runs(r["text"]) & items for r in built)
