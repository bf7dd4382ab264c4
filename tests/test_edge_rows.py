"""Rows that test tables rarely hold, with results written by hand."""


from types import SimpleNamespace

import pytest

from tests.conftest import sf_dir
from weft.functions.urls import canonical_url
from weft.operators.calendar import fill_periods
from weft.plans import crawl, events
from weft.session import path_exists, work_dir

URLS = ["http://h.test/p #x", "http://h.test/p ?utm_a=1", "http://h.test/? ", "http://h.test/?a=1 &utm_b=2#f", "HTTP://H.test:80",
        "http://h.test/?sessionid #x", "http://h.test/?sessionid &utm_b=2", "http://h.test/ #"]


def test_canonical_form_is_stable(spark):
    df = spark.createDataFrame([(u,) for u in URLS], "url string").select(canonical_url("url").alias("once"))
    rows = df.select("once", canonical_url("once").alias("twice")).collect()
    assert [r["once"] for r in rows[:5]] == ["http://h.test/p", "http://h.test/p", "http://h.test/", "http://h.test/?a=1", "http://h.test/"]
    assert all(r["once"] == r["twice"] for r in rows)


def test_props_must_be_one_json_object(spark, scratch):
    props = {'{"k":1}': (1, True), '{"k":1}{"k":2}': (None, False), "{'k': 1}": (None, False), '{"k":1}}': (None, False),
             '{"k":"1"}': (None, True), '{"k":1.5}': (None, True), "{}": (None, True), "[1]": (None, False), None: (None, False)}
    spark.createDataFrame([(i, p) for i, p in enumerate(props)], "event_id long, props string").write.parquet(f"{scratch}/events.parquet")
    found = {r["event_id"]: (r["k"], r["props_ok"]) for r in events.event_props_flatten(spark, scratch).collect()}
    assert found == dict(enumerate(props.values()))


def test_redirect_hops_up_to_the_first_repeated_url(spark):
    edges = [("a", "b"), ("b", "c"), ("x", "y"), ("y", "z"), ("z", "y"), ("w", "x"), ("self", "self"), ("s", "self")]
    redirects = spark.createDataFrame(edges, "url string, end string")
    state = crawl.follow_redirects(redirects)
    assert {(r["url"], r["end"], r["hops"]) for r in state.where("done").collect()} == {("a", "c", 2), ("b", "c", 1)}
    endless = crawl.cycle_hops(redirects, state.where("not done")).collect()
    assert {r["url"]: r["hops"] for r in endless} == {"y": 2, "z": 2, "x": 3, "w": 4, "self": 1, "s": 2}


def test_redirect_job_sets_hops(spark):
    rows = crawl.redirect_resolution(spark, sf_dir("sf0.01")).collect()
    assert rows and all(r["hops"] >= 1 and r["cycle"] == (r["final_url"] is None) for r in rows)


def test_null_keys_keep_their_counts(spark):
    df = spark.sql("SELECT * FROM VALUES (CAST(NULL AS STRING), DATE'2024-01-01', 5L), (NULL, DATE'2024-01-03', 7L) AS t(k, day, n)")
    assert sorted(r["n"] for r in fill_periods(df, ["k"], "day", "1 day", {"n": 0}).collect()) == [0, 5, 7]


def test_work_folder_does_not_depend_on_the_session():
    def session(number: int):  # Spark puts a random folder of its own below the configured one
        context = SimpleNamespace(master="spark://h", getCheckpointDir=lambda: f"/shared/{number}")
        return SimpleNamespace(conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context)

    assert work_dir(session(1), "job", "base") == work_dir(session(2), "job", "base")
    with pytest.raises(ValueError, match="checkpoint"):
        no_folder = SimpleNamespace(master="spark://h", getCheckpointDir=lambda: None)
        work_dir(SimpleNamespace(conf={}, sparkContext=no_folder), "job")


def test_path_exists_raises_for_unknown_storage(spark, scratch):
    assert path_exists(spark, scratch) and not path_exists(spark, f"{scratch}/none")
    with pytest.raises(Exception, match="nosuchstore"):
        path_exists(spark, "nosuchstore://x/y")
