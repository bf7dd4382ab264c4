import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tests.oracle import assert_same
from weft.functions.pii import redact
from weft.plans import pages, search
from weft.plans.crawl import html_text
from weft.sources.tables import schema_of

START = datetime(2026, 1, 1)
PROSE = " ".join(["Plain words about rivers and bridges fill this made up page."] * 6)


def _page(text, *links):
    return f"<html><body><nav>menu</nav><p>{text}</p>{''.join(f'<a href={chr(34)}{x}{chr(34)}>x</a>' for x in links)}</body></html>"


@pytest.fixture()
def crawl(spark, scratch):
    """A made-up crawl of one host; each row is a later fetch than the one above it."""
    rows = [
        ("/a", 200, None, _page(PROSE, "/old", "/gone", "/loop1", "/never"), {}),
        ("/old", 301, "/new", None, {}), ("/older", 302, "/old", None, {}),
        ("/new", 404, None, None, {}),
        ("/gone", 200, None, _page("once here"), {}), ("/gone", 410, None, None, {}),
        ("/loop1", 301, "/loop2", None, {}), ("/loop2", 301, "/loop1", None, {}),
        ("/moved", 200, None, _page("body before the move"), {}), ("/moved", 301, "/target", None, {}),
        ("/private", 200, None, _page(PROSE + " Private."), {"x-robots-tag": "NoIndex"}),
        ("/drafts/1", 200, None, _page(PROSE + " Draft."), {}),
    ]
    spark.createDataFrame([
        (i, "c", f"http://h.test{path}", "h.test", START + timedelta(hours=i), START + timedelta(hours=i), status,
         "text/html", 5, to, json.dumps(headers), body)
        for i, (path, status, to, body, headers) in enumerate(rows)], schema_of("web_fetches")) \
        .write.parquet(f"{scratch}/web_fetches.parquet")
    spark.createDataFrame([(1, " H.test", "noindex", "/drafts/", START, None, None), (2, "h.test", "allow", None, START, None, None)],
                          schema_of("host_policies")).write.parquet(f"{scratch}/host_policies.parquet")
    texts = [(7, PROSE.upper() + " x"), (8, PROSE + " Mail me@example.org."), (9, "too short"), (10, PROSE + " X")]
    spark.createDataFrame([(i, 1, START, "s", "en", None, t, False) for i, t in texts], schema_of("text_records")) \
        .write.parquet(f"{scratch}/text_records.parquet")
    return scratch


def test_redirects_are_folded(spark, crawl):
    got = {r["canonical_url"].removeprefix("http://h.test"): r for r in pages.redirect_canonical_pages(spark, crawl).collect()}
    assert set(got) == {"/a", "/gone", "/target", "/private", "/drafts/1"}
    assert got["/target"]["fetched_url"] == "http://h.test/moved" and "before the move" in got["/target"]["html"]
    assert (got["/target"]["n_redirects"], got["/a"]["n_redirects"], got["/target"]["host"]) == (1, 0, "h.test")


def test_noindex_by_header_and_by_rule(spark, crawl):
    got = {(r["fetch_id"], r["by_header"], r["by_rule"]) for r in pages.noindex_pages(spark, crawl).collect()}
    assert got == {(10, True, False), (11, False, True)}


def test_broken_links(spark, crawl):
    got = {tuple(x and str(x).removeprefix("http://h.test") for x in r) for r in pages.broken_links(spark, crawl).collect()}
    assert got == {("/a", "/old", "1", "/new", "404"), ("/a", "/gone", "1", "/gone", "410"), ("/a", "/loop1", "1", None, None)}


def test_corpus_of_records_and_pages(spark, crawl):
    got = {(r["origin"], r["source_id"]): r["text"] for r in pages.page_corpus_feed(spark, crawl).collect()}
    assert set(got) == {("record", "7"), ("record", "8"), ("page", "http://h.test/a")}
    assert "me@example.org" not in got["record", "8"] and "menu" not in got["page", "http://h.test/a"]


def test_corpus_text_of_a_page(spark):
    # A made-up page: all but the menu, the advert, the script and the footer is text.
    html = ('<body><header>Top</header><nav>Menu</nav><p class="banner">Banner</p><form>Form</form><aside class="big ad">Buy</aside>'
            '<script>x</script><aside class="ad-free">Aside</aside><footer>End</footer></body>')
    text = html_text(F.lit(html), pages.NOT_TEXT, pages.AD_CLASS)[1]
    assert spark.range(1).select(text).first()[0].split() == ["Top", "Banner", "Form", "Aside"]


def test_question_retrieval(spark):
    assert_same(search.question_retrieval(spark, sf_dir("sf0.01")), sf_dir("sf0.01"), search.QUESTION_RETRIEVAL_SQL)


def test_masking_reads_a_long_run_of_letters_once(spark):
    # Made-up text. Read again from each of its letters, the run would take hours.
    run = "a" * 3_000_000
    rows = spark.createDataFrame([(run + " x@example.org_y@example.org",)], "text string")
    assert rows.select(redact("text")[0]).first()[0] == run + " <EMAIL><EMAIL>"
