import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tests.oracle import assert_same
from weft.functions.urls import canonical_url, resolve_link
from weft.plans import crawl


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_canonical_url_is_idempotent(spark, data):
    c = crawl.canonical_urls(spark, sf_dir(data)).where(F.col("canonical_url").isNotNull())
    again = c.select("canonical_url", canonical_url("canonical_url").alias("twice"))
    assert again.where(F.col("canonical_url") != F.col("twice")).count() == 0


def test_canonical_url_rules(spark):
    cases = [
        (" HTTPS://Example.COM:443/a/%2Eb?utm_source=x&q=1&FBCLID=2#frag ", "https://example.com/a/.b?q=1"),
        ("http://host.test:80", "http://host.test/"),
        ("http://host.test:8080/x?sessionid=9", "http://host.test:8080/x"),
        ("ftp://host.test/", None),
        ("", None),
    ]
    df = spark.createDataFrame(cases, "url string, want string")
    got = {r["url"]: r["got"] for r in df.select("url", canonical_url("url").alias("got")).collect()}
    assert got == {u: w for u, w in cases}


def test_page_text_drops_furniture(spark):
    # A made-up page: navigation, script, an ad box, an unclosed paragraph and a footer.
    page = ("<html><head><title>A &amp; B</title><script>var x = 1;</script></head><body>"
            "<nav><a href='/'>Home</a></nav><main><h1>Head</h1><p>First para<p>Second &eacute;t&eacute;"
            "<div class=\"ad box\">Buy now</div></main><footer>All rights reserved</footer></body></html>")
    df = spark.createDataFrame([(page,)], "html string")
    title, text = crawl.html_text(F.col("html"))
    r = df.select(title.alias("t"), text.alias("x")).first()
    assert r["t"] == "A & B"
    assert r["x"] == "Head\nFirst para\nSecond été"


def test_policy_audit_finds_bad_rules(spark):
    got = crawl.policy_interval_audit(spark, sf_dir("sf0.1")).collect()
    assert len(got) > 0 and all(r["inverted"] or r["overlaps"] or r["duplicate_of"] is not None for r in got)


SQL_CASES = [
    (crawl.crawl_daily_report, crawl.CRAWL_DAILY_REPORT_SQL),
    (crawl.fetch_latency_histogram, crawl.FETCH_LATENCY_HISTOGRAM_SQL),
    (crawl.canonical_urls, crawl.CANONICAL_URLS_SQL),
    (crawl.host_url_counts, crawl.HOST_URL_COUNTS_SQL),
    (crawl.valid_fetches, crawl.FETCH_LOG_INGEST_SQL),
    (crawl.fetch_policy_lookup, crawl.FETCH_POLICY_LOOKUP_SQL),
    (crawl.blocked_fetches, crawl.BLOCKED_FETCHES_SQL),
    (crawl.crawl_page_snapshot, crawl.CRAWL_PAGE_SNAPSHOT_SQL),
    (crawl.page_change_rate, crawl.PAGE_CHANGE_RATE_SQL),
    (crawl.mirror_pages, crawl.MIRROR_PAGES_SQL),
    (crawl.fetch_arrival_lag, crawl.FETCH_ARRIVAL_LAG_SQL),
    (crawl.daily_fetches_filled, crawl.DAILY_FETCHES_FILLED_SQL),
    (crawl.frontier_url_state, crawl.FRONTIER_URL_STATE_SQL),
    (crawl.politeness_violations, crawl.POLITENESS_VIOLATIONS_SQL),
    (crawl.link_graph_build, crawl.LINK_GRAPH_BUILD_SQL),
    (crawl.inlink_counts, crawl.INLINK_COUNTS_SQL),
    (crawl.uncrawled_links, crawl.UNCRAWLED_LINKS_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, job, sql, data):
    assert_same(job(spark, sf_dir(data)), sf_dir(data), sql)


def test_policy_audit_matches_sql(spark):
    assert_same(crawl.policy_interval_audit(spark, sf_dir("sf0.1")), sf_dir("sf0.1"), crawl.POLICY_INTERVAL_AUDIT_SQL)


def test_a_url_is_canonicalized_from_one_reading(spark):
    # Each further copy of the column in the expression would be computed anew, for links with all their resolving.
    assert str(canonical_url(F.col("url"))).count("url") == 1
    assert str(canonical_url(resolve_link(F.col("href"), F.lit("http://a.b/")))).count("href") == 1
    urls = ["HTTP://A.b:80", "https://a.b:443?x=1", "http://a.b:443/%2e", "http://a.b/x ?utm_source=y#z", "ftp://a.b/", None]
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "i int, url string").orderBy("i")
    assert [r[0] for r in rows.select(canonical_url("url")).collect()] == [
        "http://a.b/", "https://a.b/?x=1", "http://a.b:443/.", "http://a.b/x", None, None]
