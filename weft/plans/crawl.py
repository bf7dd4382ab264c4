"""Batch jobs over the web crawl: the fetch log, the scheduler log and host rules.

Every job starts from one row per ``fetch_id`` (replayed rows are exact copies, so
``dropDuplicates`` on the id is enough) and works with native Spark expressions.
Per-host and per-page results are grouped aggregates that combine map-side before
the shuffle; a hot host is therefore pre-aggregated in every task instead of being
sorted in one. Host rules join fetches on the normalized host, and a rule is picked
with a ``max`` over an ordering struct, never by collecting candidates.
"""

from __future__ import annotations

import html
import re

import pandas as pd

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.functions.json_text import json_object
from weft.functions.text import once, strip_space
from weft.functions.urls import canonical_url, resolve_link, url_host, url_path
from weft.operators.calendar import fill_periods
from weft.operators.graph import connected_components, pagerank
from weft.operators.stats import lower_quantile
from weft.session import cut_lineage
from weft.sources.releases import replace_rows, stored_rows
from weft.sources.tables import column_names, read_table

_DAY_US = 86_400_000_000
# Latency histogram: 20 buckets of 500 ms over [0, 10000), plus underflow (0) and overflow (21).
LATENCY_STEP_MS = 500
LATENCY_BUCKETS = 20
# A fetch row arriving more than this many seconds after its fetch counts as late.
LATE_AFTER_S = 3600
# Relative standard deviation of the HyperLogLog++ distinct counts (1%, so 5% is five deviations).
HLL_RSD = 0.01
# Accuracy of percentile_approx: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
# Order of scheduler event kinds when two events of a URL share a timestamp (later wins).
KIND_ORDER = ["discovered", "queued", "failed", "fetched", "dropped"]
FETCH_COLUMNS = column_names("web_fetches")


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of a TIMESTAMP instant, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_DAY_US)).cast("int"))


def fetches(spark: SparkSession, base: str) -> DataFrame:
    """One row per fetch_id of the fetch log (replays dropped)."""
    return read_table(spark, base, "web_fetches").dropDuplicates(["fetch_id"])


def invalid_reason(df: DataFrame) -> Column:
    """Why a fetch row (with ``canonical_url``) is invalid, or null when it is valid."""
    return (F.when(F.col("fetched_at").isNull(), "no_fetched_at")
            .when(F.col("canonical_url").isNull(), "bad_url")
            .when(F.col("status").isNotNull() & ~F.col("status").between(100, 599), "bad_status"))


def with_canonical(df: DataFrame) -> DataFrame:
    return df.withColumn("canonical_url", canonical_url("url"))


def validate(df: DataFrame) -> DataFrame:
    """Fetch rows with ``canonical_url`` and ``reason`` (null for valid rows)."""
    c = with_canonical(df)
    return c.withColumn("reason", invalid_reason(c))


def valid_fetches(spark: SparkSession, base: str) -> DataFrame:
    """Valid distinct fetches: all fetch columns plus ``canonical_url``."""
    v = validate(fetches(spark, base))
    return v.where(F.col("reason").isNull()).select(*FETCH_COLUMNS, "canonical_url")


def canonical_urls(spark: SparkSession, base: str) -> DataFrame:
    """Canonical URL and host of every distinct fetch."""
    c = fetches(spark, base).select("fetch_id", "url", canonical_url("url").alias("canonical_url"))
    return c.withColumn("canonical_host", url_host("canonical_url"))


def _canonical_rows(spark: SparkSession, base: str) -> DataFrame:
    return canonical_urls(spark, base).where(F.col("canonical_url").isNotNull())


def host_url_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per canonical host: fetches, distinct canonical URLs and distinct raw spellings."""
    c = _canonical_rows(spark, base)
    return c.groupBy("canonical_host").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_distinct("canonical_url").alias("n_urls"),
        F.count_distinct(strip_space("url")).alias("n_spellings"))


def distinct_urls_approx(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct canonical URLs per host (1% relative deviation)."""
    c = _canonical_rows(spark, base)
    return c.groupBy("canonical_host").agg(F.approx_count_distinct("canonical_url", HLL_RSD).alias("n_urls_est"))


def parse_headers(headers: Column) -> dict[str, Column]:
    """Typed fields of a JSON header object; all null (parse_ok false) unless it is one valid object."""
    v = json_object(headers)
    ok = v.isNotNull()

    def field(path: str, typ: str) -> Column:
        return F.try_variant_get(v, path, typ)

    stamp = field("$['last-modified']", "string")
    # RFC 1123 date: the weekday is dropped, since weekday names cannot be parsed in Spark patterns.
    body = F.regexp_extract(stamp, r"^[A-Za-z]{3}, (\d{2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2}) GMT$", 1)
    last_modified = F.to_timestamp(F.try_to_timestamp(F.concat(body, F.lit(" +0000")),
                                                      F.lit("dd MMM yyyy HH:mm:ss Z")))
    return {
        "parse_ok": ok,
        "server": field("$.server", "string"),
        "content_language": F.trim(F.lower(field("$['content-language']", "string"))),
        "last_modified": F.when(ok & (body != ""), last_modified),
        "max_age": field("$.cache['max-age']", "int"),
        "noindex": once(v, lambda x: F.when(x.isNotNull(), F.coalesce(F.lower(F.try_variant_get(x, "$['x-robots-tag']", "string")).contains("noindex"), F.lit(False)))),
    }


def headers_flatten(spark: SparkSession, base: str) -> DataFrame:
    """Server, language, last-modified, cache max-age and noindex flag from each fetch's headers."""
    f = fetches(spark, base).where(F.col("headers").isNotNull())
    return f.select("fetch_id", *[c.alias(k) for k, c in parse_headers(F.col("headers")).items()])


def fetch_latency_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Counts of fetch_ms in 500 ms buckets over [0, 10 s), plus underflow and overflow buckets."""
    ms = F.col("fetch_ms")
    top = LATENCY_STEP_MS * LATENCY_BUCKETS
    bucket = (F.when(ms < 0, 0).when(ms >= top, LATENCY_BUCKETS + 1)
              .otherwise(F.floor(ms / LATENCY_STEP_MS).cast("int") + 1))
    counts = fetches(spark, base).groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    spark_ = counts.sparkSession
    grid = spark_.range(0, LATENCY_BUCKETS + 2).select(F.col("id").cast("int").alias("bucket"))
    b = F.col("bucket")
    grid = grid.select(
        "bucket",
        F.when(b > 0, (b - 1) * LATENCY_STEP_MS).cast("int").alias("lo"),
        F.when(b <= LATENCY_BUCKETS, b * LATENCY_STEP_MS).cast("int").alias("hi"))
    return (grid.join(F.broadcast(counts), "bucket", "left")
            .select("bucket", "lo", "hi", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def fetch_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per host: exact count and approximate p50, p90, p99 of fetch_ms (rank error <= n / 10000)."""
    f = fetches(spark, base).where(F.col("host").isNotNull())
    q = F.percentile_approx("fetch_ms", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = f.groupBy("host").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("host", "n", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def crawl_daily_report(spark: SparkSession, base: str) -> DataFrame:
    """Per host and UTC day: fetch volume by status class and total fetch time."""
    f = fetches(spark, base).where(F.col("host").isNotNull() & F.col("fetched_at").isNotNull())
    s = F.col("status")

    def n_if(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    ok, redirect = s.between(200, 299), s.between(300, 399)
    client, server = s.between(400, 499), s.between(500, 599)
    return f.groupBy("host", utc_day("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_fetches"), n_if(ok).alias("n_ok"), n_if(redirect).alias("n_redirect"),
        n_if(client).alias("n_client_error"), n_if(server).alias("n_server_error"),
        n_if(s.isNull()).alias("n_timeout"),
        n_if(s.isNotNull() & ~(ok | redirect | client | server)).alias("n_other"),
        F.sum("fetch_ms").cast("long").alias("total_ms"))


def daily_fetches_filled(spark: SparkSession, base: str) -> DataFrame:
    """Daily fetch counts per canonical host, with zero rows for days without fetches."""
    f = fetches(spark, base).select("fetched_at", url_host(canonical_url("url")).alias("canonical_host"))
    f = f.where(F.col("canonical_host").isNotNull() & F.col("fetched_at").isNotNull())
    counts = f.groupBy("canonical_host", utc_day("fetched_at").alias("day")).agg(F.count(F.lit(1)).alias("n_fetches"))
    filled = fill_periods(counts, ["canonical_host"], "day", "1 day", {"n_fetches": 0})
    return filled.select("canonical_host", "day", F.col("n_fetches").cast("long"))


def fetch_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per column of the raw fetch log: rows, exact nulls and a HyperLogLog++ distinct estimate.

    All columns are profiled in one pass over the table; the wide result row is then
    unpivoted into one row per column.
    """
    f = read_table(spark, base, "web_fetches")
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in FETCH_COLUMNS:
        aggs.append(F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"{c}__null"))
        aggs.append(F.approx_count_distinct(c, HLL_RSD).alias(f"{c}__nd"))
    wide = f.agg(*aggs)
    per_col = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("n_null"),
                        F.col(f"{c}__nd").alias("n_distinct_est")) for c in FETCH_COLUMNS]
    return wide.select("n_rows", F.explode(F.array(*per_col)).alias("p")).select(
        "p.column_name", "n_rows", "p.n_null", "p.n_distinct_est")


def fetch_arrival_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per host and UTC day: fetch count, late arrivals, largest and 99th-percentile lag in seconds."""
    f = fetches(spark, base).where(F.col("host").isNotNull() & F.col("fetched_at").isNotNull())
    lag = F.floor((F.unix_micros("ingested_at") - F.unix_micros("fetched_at")) / F.lit(1_000_000)).cast("long")
    f = f.select("host", utc_day("fetched_at").alias("day"), lag.alias("lag"))
    g = f.groupBy("host", "day").agg(F.count(F.lit(1)).alias("n_fetches"),
                                     F.count(F.when(F.col("lag") > LATE_AFTER_S, F.lit(1))).alias("n_late"),
                                     F.max("lag").alias("max_lag_s"))
    p99 = lower_quantile(f, ["host", "day"], "lag", 0.99, "p99_lag_s").select("host", "day", "p99_lag_s")
    return g.join(p99, ["host", "day"], "left").select(
        "host", "day", "n_fetches", "n_late", "max_lag_s", F.col("p99_lag_s").cast("long"))


def mime_type(mime: str | Column) -> Column:
    """Media type of a Content-Type value: lower-cased, parameters cut at ';', trimmed."""
    m = F.col(mime) if isinstance(mime, str) else mime
    return F.trim(F.substring_index(F.lower(m), ";", 1))


PAGE_COLUMNS = ["canonical_url", "fetch_id", "fetched_at", "host", "mime_type", "html"]


def latest_pages(ok_fetches: DataFrame) -> DataFrame:
    """Per canonical_url, the row with the latest fetched_at, ties to the larger fetch_id.

    A ``max`` over (fetched_at, fetch_id, payload): associative, so merging batches in
    any order or grouping gives the same table, and combined map-side.
    """
    best = F.max(F.struct("fetched_at", "fetch_id", "host", "mime_type", "html")).alias("b")
    g = ok_fetches.groupBy("canonical_url").agg(best)
    return g.select("canonical_url", "b.fetch_id", "b.fetched_at", "b.host", "b.mime_type", "b.html")


def page_rows(valid: DataFrame) -> DataFrame:
    """Successful html-bearing fetches shaped as page rows."""
    ok = valid.where((F.col("status") == 200) & F.col("html").isNotNull())
    return ok.select("canonical_url", "fetch_id", "fetched_at", "host", mime_type("mime").alias("mime_type"), "html")


def upsert_pages(spark: SparkSession, table: str, new_fetches: DataFrame) -> DataFrame:
    """Merge valid fetches into the page table at ``table``: a row is replaced only by a later fetch.

    Which fetch of a page is the latest is decided without its html, which is joined to the winners.
    Readers see the old version until the new one is complete. Returns the table read back.
    """
    incoming, stored = page_rows(new_fetches), stored_rows(spark, table)
    if stored is not None:
        incoming = stored.unionByName(incoming.join(stored, "fetch_id", "left_anti"))
    last = incoming.groupBy("canonical_url").agg(F.max(F.struct("fetched_at", "fetch_id"))["fetch_id"].alias("fetch_id"))
    winners = incoming.join(last.select("fetch_id"), "fetch_id", "left_semi").dropDuplicates(["fetch_id"])
    return replace_rows(table, winners.select(*PAGE_COLUMNS))


def page_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Current page per canonical URL: its latest successful html-bearing fetch."""
    return latest_pages(page_rows(valid_fetches(spark, base)))


def crawl_page_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Upsert every valid fetch into the page table and return it.

    The table is kept under the job's work folder; rerunning over the same log leaves
    it unchanged, and feeding the log in increments gives the same table.
    """
    from weft.session import work_dir

    table = work_dir(spark, "crawl_page_snapshot", base) + "/pages"
    return upsert_pages(spark, table, valid_fetches(spark, base)).select(*PAGE_COLUMNS)


def _body_key(html: str = "html") -> list[Column]:
    """Fixed-size stand-in for a body: SHA-256 digest plus byte length."""
    return [F.sha2(F.col(html), 256).alias("_h"), F.length(F.encode(F.col(html), "UTF-8")).alias("_len")]


def page_change_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per page: successful fetches, distinct bodies, body changes between adjacent fetches, first and last time."""
    p = valid_fetches(spark, base).where((F.col("status") == 200) & F.col("html").isNotNull())
    p = p.select("canonical_url", "fetched_at", "fetch_id", F.struct(*_body_key()).alias("body"))
    w = Window.partitionBy("canonical_url").orderBy("fetched_at", "fetch_id")
    p = p.withColumn("changed", (F.lag("body").over(w) != F.col("body")).cast("int"))
    return p.groupBy("canonical_url").agg(
        F.count(F.lit(1)).alias("n_fetches"), F.count_distinct("body").alias("n_versions"),
        F.coalesce(F.sum("changed"), F.lit(0)).cast("long").alias("n_changes"),
        F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"))


def mirror_pages(spark: SparkSession, base: str) -> DataFrame:
    """Current pages sharing a byte-identical body with another page, under the smallest such URL."""
    pages = page_snapshot(spark, base).select("canonical_url", "host", *_body_key())
    groups = pages.groupBy("_h", "_len").agg(F.min("canonical_url").alias("rep_url"),
                                            F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") > 1)
    return pages.join(groups, ["_h", "_len"]).select("canonical_url", "host", "rep_url", "n_copies")


# ---------------------------------------------------------------------------------------------
# Host rules
# ---------------------------------------------------------------------------------------------

def policies(spark: SparkSession, base: str) -> DataFrame:
    """Host rules with the normalized host (``rule_host``) and an open end as null."""
    p = read_table(spark, base, "host_policies")
    return p.withColumn("rule_host", F.lower(strip_space("host")))


def applicable_rules(fetch_rows: DataFrame, rules: DataFrame) -> DataFrame:
    """(fetch, rule) pairs where the rule covers the fetch's host, path and time.

    The join key is the host; a hot host's fetches meet only that host's few rules, and
    adaptive execution splits a skewed host partition across tasks.
    """
    r = rules.where(F.col("effective_to").isNull() | (F.col("effective_to") >= F.col("effective_from")))
    f = fetch_rows.withColumn("_path", url_path("canonical_url"))
    cond = ((f["host"] == r["rule_host"])
            & (r["path_prefix"].isNull() | f["_path"].startswith(r["path_prefix"]))
            & (r["effective_from"] <= f["fetched_at"])
            & (r["effective_to"].isNull() | (f["fetched_at"] < r["effective_to"])))
    return f.join(r.drop("host"), cond)


def _rule_choice(pairs: DataFrame) -> DataFrame:
    """Per fetch, the rule with the latest start, then longest prefix, then smallest id."""
    order = F.struct(F.col("effective_from"), F.coalesce(F.length("path_prefix"), F.lit(-1)),
                     -F.col("policy_id"), F.col("policy_id").alias("pid"), F.col("action"), F.col("max_rps"))
    g = pairs.groupBy("fetch_id").agg(F.max(order).alias("r"))
    return g.select("fetch_id", F.col("r.pid").alias("policy_id"), F.col("r.action").alias("action"),
                    F.col("r.max_rps").alias("max_rps"))


def _policy_lookup(spark: SparkSession, base: str) -> DataFrame:
    f = valid_fetches(spark, base).where(F.col("host").isNotNull()).select(
        "fetch_id", "host", "fetched_at", "canonical_url")
    chosen = _rule_choice(applicable_rules(f, policies(spark, base)))
    return f.join(chosen, "fetch_id", "left")


def fetch_policy_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Every valid fetch with the host rule in effect at its fetch time (null when none)."""
    return _policy_lookup(spark, base).select("fetch_id", "host", "fetched_at", "policy_id", "action")


def blocked_fetches(spark: SparkSession, base: str) -> DataFrame:
    """(fetch, block rule) pairs: every block rule covering a valid fetch's host, path and time."""
    f = valid_fetches(spark, base).where(F.col("host").isNotNull()).select(
        "fetch_id", "host", "fetched_at", "canonical_url", "status")
    rules = policies(spark, base).where(F.col("action") == "block")
    return applicable_rules(f, rules).select("fetch_id", "policy_id", "canonical_url", "fetched_at", "status")


def politeness_violations(spark: SparkSession, base: str) -> DataFrame:
    """Seconds in which a host got more fetches than its chosen throttle rule's max_rps."""
    t = _policy_lookup(spark, base).where((F.col("action") == "throttle") & F.col("max_rps").isNotNull())
    g = t.groupBy("policy_id", "host", F.date_trunc("second", "fetched_at").alias("second")).agg(
        F.count(F.lit(1)).alias("n_fetches"), F.first("max_rps").alias("max_rps"))
    return g.where(F.col("n_fetches") > F.col("max_rps"))


_FAR_FUTURE = "9999-12-31 00:00:00"


def policy_interval_audit(spark: SparkSession, base: str) -> DataFrame:
    """Rules that end before they start, overlap a rule of the same scope, or repeat one.

    Overlaps are found in one sorted pass per scope (host, path prefix): a rule meets an
    earlier-starting rule when the running maximum end before it exceeds its start, and
    a later one when the next start lies before its end. No pairs are formed. Empty and
    inverted intervals hold no instant and are left out of that pass.
    """
    p = policies(spark, base)
    end = F.coalesce(F.col("effective_to"), F.to_timestamp(F.lit(_FAR_FUTURE)))
    p = p.withColumn("_end", end).withColumn("inverted", F.col("effective_to") < F.col("effective_from"))
    scope = ["rule_host", "_prefix"]
    p = p.withColumn("_prefix", F.struct(F.col("path_prefix").alias("v")))
    nonempty = p.where(F.col("effective_from") < F.col("_end"))
    w = Window.partitionBy(*scope).orderBy("effective_from", "policy_id")
    before = F.max("_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    nxt = F.lead("effective_from").over(w)
    ov = nonempty.select("policy_id", ((before > F.col("effective_from")) | (nxt < F.col("_end"))).alias("ov"))
    dup_key = scope + ["action", "effective_from", "_to", "_rps"]
    d = p.withColumn("_to", F.struct(F.col("effective_to").alias("v"))).withColumn(
        "_rps", F.struct(F.col("max_rps").alias("v")))
    m1 = d.groupBy(*dup_key).agg(F.min("policy_id").alias("m1"))
    d = d.join(m1, dup_key)
    m2 = d.where(F.col("policy_id") != F.col("m1")).groupBy(*dup_key).agg(F.min("policy_id").alias("m2"))
    d = d.join(m2, dup_key, "left").select(
        "policy_id", "rule_host", "inverted",
        F.when(F.col("policy_id") == F.col("m1"), F.col("m2")).otherwise(F.col("m1")).alias("duplicate_of"))
    out = d.join(ov, "policy_id", "left").select(
        "policy_id", F.col("rule_host").alias("host"), F.coalesce("inverted", F.lit(False)).alias("inverted"),
        F.coalesce(F.col("ov"), F.lit(False)).alias("overlaps"), "duplicate_of")
    return out.where(F.col("inverted") | F.col("overlaps") | F.col("duplicate_of").isNotNull())


# ---------------------------------------------------------------------------------------------
# Link graph
# ---------------------------------------------------------------------------------------------

# The double-quoted href of an <a> tag; tag and attribute names in any case.
HREF_PATTERN = r'(?i)<a\s(?:[^>]*?\s)?href\s*=\s*"([^"]*)"'


def page_links(pages: DataFrame) -> DataFrame:
    """Canonical (src_url, dst_url, src_host, dst_host, n_links) edges of html pages."""
    p = pages.where(F.col("mime_type") == "text/html")
    hrefs = p.select(F.col("canonical_url").alias("src_url"),
                     F.explode(F.regexp_extract_all("html", F.lit(HREF_PATTERN), 1)).alias("href"))
    links = hrefs.select("src_url", canonical_url(resolve_link(F.col("href"), F.col("src_url"))).alias("dst_url"))
    g = links.where(F.col("dst_url").isNotNull()).groupBy("src_url", "dst_url").agg(F.count(F.lit(1)).alias("n_links"))
    return g.select("src_url", "dst_url", url_host("src_url").alias("src_host"), url_host("dst_url").alias("dst_host"),
                    "n_links")


def link_graph_build(spark: SparkSession, base: str) -> DataFrame:
    """Outgoing links of every current html page as canonical, counted edges."""
    return page_links(page_snapshot(spark, base))


def inlink_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per linked URL: linking pages, distinct other hosts linking, and whether it is a crawled page."""
    pages = page_snapshot(spark, base)
    links = page_links(pages)
    g = links.groupBy("dst_url").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_distinct(F.when(F.col("src_host") != F.col("dst_host"), F.col("src_host"))).alias("n_hosts"))
    crawled = pages.select(F.col("canonical_url").alias("dst_url"), F.lit(True).alias("crawled"))
    return g.join(crawled, "dst_url", "left").select("dst_url", "n_pages", "n_hosts",
                                                     F.coalesce("crawled", F.lit(False)).alias("crawled"))


def uncrawled_links(spark: SparkSession, base: str) -> DataFrame:
    """Linked URLs never fetched (in any status), with counts of linking pages and hosts."""
    valid = valid_fetches(spark, base)
    links = page_links(page_rows(valid).transform(latest_pages))
    fetched = valid.select(F.col("canonical_url").alias("dst_url")).distinct()
    todo = links.join(fetched, "dst_url", "left_anti")
    return todo.groupBy("dst_url", "dst_host").agg(F.count(F.lit(1)).alias("n_src"),
                                                   F.count_distinct("src_host").alias("n_src_hosts"))


def follow_redirects(redirects: DataFrame) -> DataFrame:
    """``url, end, hops, done`` for ``url, end``: where each chain leads, and after how many steps.

    Pointer jumping: each round every unfinished URL jumps to the end of its target's current chain
    and adds its hops. Chains that aren't done once all redirects are covered run into a cycle; their
    ``end`` is a URL on it.
    """
    is_redirect = redirects.select(F.col("url").alias("end"), F.lit(True).alias("r"))
    state = cut_lineage(redirects.join(is_redirect, "end", "left").select(
        "url", "end", F.lit(1).cast("long").alias("hops"), F.col("r").isNull().alias("done")))
    n, covered = redirects.count(), 1
    while covered <= n and state.where(~F.col("done")).limit(1).count():
        nxt = state.select(F.col("url").alias("end"), F.col("end").alias("end2"), F.col("hops").alias("hops2"),
                           F.col("done").alias("done2"))
        state = cut_lineage(state.join(nxt, "end", "left").select(
            "url",
            F.when(F.col("done"), F.col("end")).otherwise(F.col("end2")).alias("end"),
            F.when(F.col("done"), F.col("hops")).otherwise(F.col("hops") + F.col("hops2")).alias("hops"),
            F.when(F.col("done"), F.lit(True)).otherwise(F.col("done2")).alias("done")))
        covered *= 2
    return state


def cycle_hops(redirects: DataFrame, endless: DataFrame) -> DataFrame:
    """``url, hops`` for chains without an end: redirects followed until a URL comes up again.

    ``endless`` holds their ``url`` and, as ``end``, the URLs on their cycles. A URL on a cycle takes
    its length; one that leads to it takes its distance on top.
    """
    on_cycle = cut_lineage(endless.select(F.col("end").alias("url")).distinct())
    ring = redirects.join(on_cycle, "url", "left_semi")
    groups = connected_components(ring, "url", "end").select(F.col("node").alias("url"), "component")
    lengths = groups.groupBy("component").agg(F.count(F.lit(1)).alias("length"))
    sizes = cut_lineage(on_cycle.join(groups.join(lengths, "component"), "url", "left")
                        .select("url", F.coalesce("length", F.lit(1)).alias("hops")))  # 1: it redirects to itself
    leading = redirects.join(endless, "url", "left_semi").join(on_cycle, "url", "left_anti")
    distance = follow_redirects(cut_lineage(leading)).select("url", "end", F.col("hops").alias("steps"))
    return sizes.unionByName(distance.join(sizes.withColumnRenamed("url", "end"), "end")
                             .select("url", (F.col("steps") + F.col("hops")).alias("hops")))


def redirect_resolution(spark: SparkSession, base: str) -> DataFrame:
    """Final target and hop count of every redirecting URL, with cycles flagged.

    In a cycle ``final_url`` is null, and the hops lead to the first URL that comes up again.
    """
    v = valid_fetches(spark, base)
    last = v.groupBy("canonical_url").agg(F.max(F.struct("fetched_at", "fetch_id", "status", "redirect_to")).alias("b"))
    redir = last.where(F.col("b.status").isin(301, 302) & F.col("b.redirect_to").isNotNull()).select(
        F.col("canonical_url").alias("url"),
        canonical_url(resolve_link(F.col("b.redirect_to"), F.col("canonical_url"))).alias("end"))
    redir = cut_lineage(redir)
    state = follow_redirects(redir)
    cyclic = cycle_hops(redir, state.where(~F.col("done"))).withColumnRenamed("hops", "cycle_hops")
    return state.join(cyclic, "url", "left").select(
        F.col("url").alias("canonical_url"), F.when(F.col("done"), F.col("end")).alias("final_url"),
        F.coalesce("cycle_hops", "hops").cast("int").alias("hops"), (~F.col("done")).alias("cycle"))


def host_pagerank(spark: SparkSession, base: str) -> DataFrame:
    """PageRank (damping 0.85) of hosts over cross-host links weighted by distinct URL pairs."""
    links = link_graph_build(spark, base).where(F.col("src_host") != F.col("dst_host"))
    edges = links.groupBy(F.col("src_host").alias("src"), F.col("dst_host").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight"))
    return pagerank(edges).select(F.col("node").alias("host"), "rank")


# ---------------------------------------------------------------------------------------------
# Scheduler log
# ---------------------------------------------------------------------------------------------

def frontier_url_state(spark: SparkSession, base: str) -> DataFrame:
    """Per canonical URL of the scheduler log: latest state, discovery time, attempts, last time, events."""
    e = read_table(spark, base, "frontier_events").dropDuplicates(["event_id"])
    e = e.withColumn("canonical_url", canonical_url("url")).where(F.col("canonical_url").isNotNull())
    rank = F.array_position(F.array(*[F.lit(k) for k in KIND_ORDER]), F.col("kind"))
    g = e.groupBy("canonical_url").agg(
        F.max(F.struct(F.col("at"), rank, F.col("event_id"), F.col("kind").alias("k"))).alias("last"),
        F.min(F.when(F.col("kind") == "discovered", F.col("at"))).alias("discovered_at"),
        F.coalesce(F.max("attempt"), F.lit(0)).alias("attempts"),
        F.max("at").alias("last_at"), F.count(F.lit(1)).alias("n_events"))
    return g.select("canonical_url", F.col("last.k").alias("state"), "discovered_at",
                    F.col("attempts").cast("int"), "last_at", "n_events")


# ---------------------------------------------------------------------------------------------
# Page text
# ---------------------------------------------------------------------------------------------

# Elements whose content is never main text: code, styling, navigation, page furniture.
DROP_ELEMENTS = ["script", "style", "noscript", "template", "nav", "header", "footer", "aside", "form", "iframe"]
# Containers whose class or id marks advertising or sponsored content.
AD_MARKERS = ["ad", "ads", "advert", "advertisement", "banner", "sponsor", "sponsored", "promo"]
# The start tag of such a container.
AD_TAG = (rf"<(div|section|span|p|ins)\b[^>]*\b(?:class|id)\s*=\s*\"(?:[^\"]*[\s_-])?(?:{'|'.join(AD_MARKERS)})(?:[\s_-][^\"]*)?\"[^>]*>")
# Block-level tags whose boundaries become line breaks in the extracted text.
BLOCK_TAGS = ["p", "div", "br", "li", "h1", "h2", "h3", "h4", "h5", "h6", "tr", "section", "article", "main",
              "blockquote", "pre", "ul", "ol", "table"]


def _unescape(s: pd.Series) -> pd.Series:
    return s.map(lambda v: html.unescape(v) if isinstance(v, str) else v)


def unescape_html(text: Column) -> Column:
    """HTML character references decoded (named, decimal and hex) by an Arrow-batched pandas UDF."""
    return F.pandas_udf(_unescape, "string")(text)


def html_text(html: Column, drop_elements: list[str] = DROP_ELEMENTS, ad_tag: str = AD_TAG) -> tuple[Column, Column]:
    """(title, main text) of an html body with Java regular expressions.

    Elements named in ``drop_elements`` (an unclosed one runs to the end of the body) and those
    that start with ``ad_tag``, whose first group is the element's name, are removed whole; block boundaries become newlines, other tags vanish, entities
    are decoded, and blank runs collapse. Tolerant of unclosed ``<p>``.
    """
    unescape = unescape_html
    title = F.regexp_extract(html, r"(?is)<title[^>]*>(.*?)</title>", 1)
    body = F.regexp_replace(html, r"(?is)<head\b.*?</head>", " ")
    body = F.regexp_replace(body, r"(?s)<!--.*?-->", " ")
    drop = "|".join(drop_elements)
    body = F.regexp_replace(body, rf"(?is)<({drop})\b[^>]*>.*?(</\1\s*>|$)", " ")
    body = F.regexp_replace(body, rf"(?is){ad_tag}.*?</\1\s*>", " ")
    blocks = "|".join(BLOCK_TAGS)
    body = F.regexp_replace(body, rf"(?i)</?({blocks})\b[^>]*>", "\n")
    body = F.regexp_replace(body, r"(?s)<[^>]*>", "")
    body = unescape(body)
    body = F.regexp_replace(body, r"[ \t\x0B\f\r ]+", " ")
    body = F.regexp_replace(body, r" *\n[ \n]*", "\n")
    text = F.trim(F.regexp_replace(body, r"^\n+|\n+$", ""))
    t = F.trim(F.regexp_replace(unescape(title), r"(?U)\s+", " "))
    return F.when(t != "", t), text


def page_text_extraction(spark: SparkSession, base: str) -> DataFrame:
    """Title and clean main text of every current html page, with its word count."""
    pages = page_snapshot(spark, base).where(F.col("mime_type") == "text/html")
    title, text = html_text(F.col("html"))
    out = pages.select("canonical_url", "fetch_id", "host", title.alias("title"), text.alias("text"))
    return out.withColumn("n_words", F.size(F.regexp_extract_all("text", F.lit(r"[\p{L}\p{Nd}]+"), 0)))


# Reference SQL (DuckDB) for the fetch reports.
CRAWL_DAILY_REPORT_SQL = """
WITH f AS (SELECT DISTINCT ON (fetch_id) * FROM web_fetches WHERE host IS NOT NULL AND fetched_at IS NOT NULL)
SELECT host, CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS n_fetches,
       count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS n_ok,
       count(*) FILTER (WHERE status BETWEEN 300 AND 399) AS n_redirect,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS n_client_error,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS n_server_error,
       count(*) FILTER (WHERE status IS NULL) AS n_timeout,
       count(*) FILTER (WHERE status IS NOT NULL AND status NOT BETWEEN 200 AND 599) AS n_other,
       CAST(sum(fetch_ms) AS BIGINT) AS total_ms
FROM f GROUP BY ALL
"""

FETCH_LATENCY_HISTOGRAM_SQL = """
WITH f AS (SELECT DISTINCT ON (fetch_id) fetch_ms FROM web_fetches),
b AS (SELECT CASE WHEN fetch_ms < 0 THEN 0 WHEN fetch_ms >= 10000 THEN 21
                  ELSE CAST(floor(fetch_ms / 500) AS INT) + 1 END AS bucket FROM f),
g AS (SELECT CAST(range AS INT) AS bucket FROM range(0, 22))
SELECT g.bucket, CASE WHEN g.bucket > 0 THEN CAST((g.bucket - 1) * 500 AS INT) END AS lo,
       CASE WHEN g.bucket <= 20 THEN CAST(g.bucket * 500 AS INT) END AS hi,
       count(b.bucket) AS n
FROM g LEFT JOIN b ON g.bucket = b.bucket GROUP BY g.bucket
"""


# Reference SQL (DuckDB) for URL canonicalization of the rows of ``f0``, step by step.
_CANONICAL_STEPS_SQL = r"""
c0 AS (SELECT *, regexp_replace(url, '^\s+|\s+$', '', 'g') AS u FROM f0),
c1 AS (SELECT *, lower(regexp_extract(u, '^([A-Za-z]+)://', 1)) AS sch,
              lower(regexp_extract(u, '^[A-Za-z]+://([A-Za-z0-9.-]+)', 1)) AS hst,
              regexp_extract(u, '^[A-Za-z]+://[A-Za-z0-9.-]+:([0-9]+)', 1) AS prt,
              regexp_extract(regexp_replace(regexp_extract(u, '(?s)^[A-Za-z]+://[A-Za-z0-9.-]+(?::[0-9]+)?(.*)$', 1),
                                            '%2[Ee]', '.', 'g'), '(?s)^([^#]*)', 1) AS nofrag
       FROM c0),
c2 AS (SELECT *, regexp_extract(nofrag, '(?s)^([^?]*)', 1) AS pth,
              regexp_replace(array_to_string(list_filter(string_split(regexp_extract(nofrag, '(?s)^[^?]*\?(.*)$', 1), '&'),
                  lambda p: NOT (starts_with(lower(split_part(p, '=', 1)), 'utm_')
                                 OR regexp_full_match(lower(split_part(p, '=', 1)), '(fbclid|sessionid)\s*'))), '&'), '\s+$', '') AS kept
       FROM c1),
canon AS (SELECT *, CASE WHEN regexp_full_match(u, '(?s)(?i:https?)://[A-Za-z0-9.-]+(?::[0-9]+)?(?:[/?#].*)?')
                    THEN sch || '://' || hst
                         || CASE WHEN prt = '' OR (sch = 'http' AND prt = '80') OR (sch = 'https' AND prt = '443')
                                 THEN '' ELSE ':' || prt END
                         || CASE WHEN pth = '' THEN '/' WHEN kept = '' THEN regexp_replace(pth, '\s+$', '') ELSE pth END
                         || CASE WHEN kept <> '' THEN '?' || kept ELSE '' END END AS canonical_url
          FROM c2)
"""


def _canonical_sql(source: str, prefix: str = "") -> str:
    """CTEs ending in ``<prefix>canon``: the rows of ``source`` with ``u`` (trimmed url) and ``canonical_url``."""
    sql = f"f0 AS ({source}),\n" + _CANONICAL_STEPS_SQL
    return re.sub(r"\b(f0|c0|c1|c2|canon)\b", prefix + r"\1", sql) if prefix else sql


CANONICAL_FETCHES_SQL = _canonical_sql("SELECT DISTINCT ON (fetch_id) * FROM web_fetches")


CANONICAL_URLS_SQL = f"""
WITH {CANONICAL_FETCHES_SQL}
SELECT fetch_id, url, canonical_url,
       CASE WHEN canonical_url IS NOT NULL THEN regexp_extract(canonical_url, '^[a-z]+://([^/:?#]+)', 1) END
         AS canonical_host
FROM canon
"""

HOST_URL_COUNTS_SQL = f"""
WITH {CANONICAL_FETCHES_SQL}
SELECT regexp_extract(canonical_url, '^[a-z]+://([^/:?#]+)', 1) AS canonical_host, count(*) AS n_fetches,
       count(DISTINCT canonical_url) AS n_urls, count(DISTINCT u) AS n_spellings
FROM canon WHERE canonical_url IS NOT NULL GROUP BY 1
"""

FETCH_LOG_INGEST_SQL = f"""
WITH {CANONICAL_FETCHES_SQL}
SELECT fetch_id, crawl_id, url, host, fetched_at, ingested_at, status, mime, fetch_ms, redirect_to, headers, html,
       canonical_url
FROM canon
WHERE fetched_at IS NOT NULL AND canonical_url IS NOT NULL AND (status IS NULL OR status BETWEEN 100 AND 599)
"""

_APPLICABLE_RULES_SQL = CANONICAL_FETCHES_SQL + r""",
valid AS (SELECT *, regexp_extract(canonical_url, '^[a-z]+://[^/?#]+([^?#]*)', 1) AS pth2 FROM canon
          WHERE fetched_at IS NOT NULL AND canonical_url IS NOT NULL AND host IS NOT NULL
            AND (status IS NULL OR status BETWEEN 100 AND 599)),
pol AS (SELECT *, lower(trim(host)) AS rule_host FROM host_policies
        WHERE effective_to IS NULL OR effective_to >= effective_from),
app AS (SELECT v.fetch_id, v.host, v.fetched_at, v.canonical_url, v.status, p.policy_id, p.action,
               p.effective_from, p.path_prefix
        FROM valid v JOIN pol p ON v.host = p.rule_host
         AND (p.path_prefix IS NULL OR starts_with(v.pth2, p.path_prefix))
         AND p.effective_from <= v.fetched_at AND (p.effective_to IS NULL OR v.fetched_at < p.effective_to))
"""

FETCH_POLICY_LOOKUP_SQL = f"""
WITH {_APPLICABLE_RULES_SQL},
pick AS (SELECT fetch_id, policy_id, action FROM (
           SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY effective_from DESC,
                                        coalesce(length(path_prefix), -1) DESC, policy_id) AS rn FROM app)
         WHERE rn = 1)
SELECT v.fetch_id, v.host, v.fetched_at, pick.policy_id, pick.action
FROM valid v LEFT JOIN pick ON v.fetch_id = pick.fetch_id
"""

BLOCKED_FETCHES_SQL = f"""
WITH {_APPLICABLE_RULES_SQL}
SELECT fetch_id, policy_id, canonical_url, fetched_at, status FROM app WHERE action = 'block'
"""

_PAGE_FETCHES_SQL = CANONICAL_FETCHES_SQL + r""",
ok AS (SELECT * FROM canon WHERE fetched_at IS NOT NULL AND canonical_url IS NOT NULL AND status = 200
         AND html IS NOT NULL),
snap AS (SELECT canonical_url, fetch_id, fetched_at, host, trim(split_part(lower(mime), ';', 1)) AS mime_type, html
         FROM (SELECT *, row_number() OVER (PARTITION BY canonical_url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
               FROM ok) WHERE rn = 1)
"""

CRAWL_PAGE_SNAPSHOT_SQL = f"WITH {_PAGE_FETCHES_SQL} SELECT * FROM snap"

PAGE_CHANGE_RATE_SQL = f"""
WITH {_PAGE_FETCHES_SQL},
o AS (SELECT canonical_url, fetched_at, html,
             lag(html) OVER (PARTITION BY canonical_url ORDER BY fetched_at, fetch_id) AS prev FROM ok)
SELECT canonical_url, count(*) AS n_fetches, count(DISTINCT html) AS n_versions,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> html) AS n_changes,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM o GROUP BY canonical_url
"""

MIRROR_PAGES_SQL = f"""
WITH {_PAGE_FETCHES_SQL},
g AS (SELECT html, min(canonical_url) AS rep_url, count(*) AS n_copies FROM snap GROUP BY html HAVING count(*) > 1)
SELECT s.canonical_url, s.host, g.rep_url, g.n_copies FROM snap s JOIN g ON s.html = g.html
"""

FETCH_ARRIVAL_LAG_SQL = """
WITH f AS (SELECT DISTINCT ON (fetch_id) * FROM web_fetches WHERE host IS NOT NULL AND fetched_at IS NOT NULL),
l AS (SELECT host, CAST(timezone('UTC', fetched_at) AS DATE) AS day,
             CAST(floor((epoch_us(ingested_at) - epoch_us(fetched_at)) / 1000000.0) AS BIGINT) AS lag FROM f),
r AS (SELECT *, row_number() OVER (PARTITION BY host, day ORDER BY lag) AS k,
             count(*) OVER (PARTITION BY host, day) AS n FROM l)
SELECT host, day, count(*) AS n_fetches, count(*) FILTER (WHERE lag > 3600) AS n_late, max(lag) AS max_lag_s,
       max(lag) FILTER (WHERE k = (99 * n + 99) // 100) AS p99_lag_s
FROM r GROUP BY host, day
"""

DAILY_FETCHES_FILLED_SQL = f"""
WITH {CANONICAL_FETCHES_SQL},
d AS (SELECT regexp_extract(canonical_url, '^[a-z]+://([^/:?#]+)', 1) AS canonical_host,
             CAST(timezone('UTC', fetched_at) AS DATE) AS day
      FROM canon WHERE canonical_url IS NOT NULL AND fetched_at IS NOT NULL),
c AS (SELECT canonical_host, day, count(*) AS n FROM d GROUP BY ALL),
span AS (SELECT canonical_host, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day
         FROM c GROUP BY canonical_host)
SELECT s.canonical_host, CAST(s.day AS DATE) AS day, coalesce(c.n, 0) AS n_fetches
FROM span s LEFT JOIN c ON s.canonical_host = c.canonical_host AND CAST(s.day AS DATE) = c.day
"""

FRONTIER_URL_STATE_SQL = f"""
WITH {_canonical_sql("SELECT DISTINCT ON (event_id) * FROM frontier_events")},
e AS (SELECT *, list_position(['discovered', 'queued', 'failed', 'fetched', 'dropped'], kind) AS kr
      FROM canon WHERE canonical_url IS NOT NULL),
last AS (SELECT canonical_url, kind AS state FROM (
           SELECT *, row_number() OVER (PARTITION BY canonical_url ORDER BY "at" DESC, kr DESC, event_id DESC) AS rn
           FROM e) WHERE rn = 1)
SELECT e.canonical_url, last.state, min("at") FILTER (WHERE kind = 'discovered') AS discovered_at,
       CAST(coalesce(max(attempt), 0) AS INT) AS attempts, max("at") AS last_at, count(*) AS n_events
FROM e JOIN last ON e.canonical_url = last.canonical_url GROUP BY e.canonical_url, last.state
"""

POLICY_INTERVAL_AUDIT_SQL = """
WITH p AS (SELECT policy_id, lower(trim(host)) AS h, path_prefix, action, effective_from AS f, effective_to AS t,
                  max_rps, coalesce(effective_to, TIMESTAMP '9999-12-31') AS e FROM host_policies),
ov AS (SELECT a.policy_id FROM p a JOIN p b ON a.h = b.h AND a.path_prefix IS NOT DISTINCT FROM b.path_prefix
        AND a.policy_id <> b.policy_id AND a.f < b.e AND b.f < a.e AND a.f < a.e AND b.f < b.e GROUP BY a.policy_id),
du AS (SELECT a.policy_id, min(b.policy_id) AS d FROM p a JOIN p b ON a.h = b.h
        AND a.path_prefix IS NOT DISTINCT FROM b.path_prefix AND a.action = b.action AND a.f = b.f
        AND a.t IS NOT DISTINCT FROM b.t AND a.max_rps IS NOT DISTINCT FROM b.max_rps
        AND a.policy_id <> b.policy_id GROUP BY a.policy_id)
SELECT p.policy_id, p.h AS host, coalesce(p.t < p.f, false) AS inverted, ov.policy_id IS NOT NULL AS "overlaps",
       du.d AS duplicate_of
FROM p LEFT JOIN ov USING (policy_id) LEFT JOIN du USING (policy_id)
WHERE coalesce(p.t < p.f, false) OR ov.policy_id IS NOT NULL OR du.d IS NOT NULL
"""

POLITENESS_VIOLATIONS_SQL = f"""
WITH {_APPLICABLE_RULES_SQL},
pick AS (SELECT * FROM (
           SELECT app.*, p.max_rps, row_number() OVER (PARTITION BY fetch_id ORDER BY app.effective_from DESC,
                  coalesce(length(app.path_prefix), -1) DESC, app.policy_id) AS rn
           FROM app JOIN host_policies p ON app.policy_id = p.policy_id) WHERE rn = 1)
SELECT policy_id, host, date_trunc('second', fetched_at) AS second, count(*) AS n_fetches, any_value(max_rps) AS max_rps
FROM pick WHERE action = 'throttle' AND max_rps IS NOT NULL
GROUP BY policy_id, host, date_trunc('second', fetched_at)
HAVING count(*) > any_value(max_rps)
"""

_LINKS_SQL = _PAGE_FETCHES_SQL + ",\n" + _canonical_sql(r"""
  SELECT src_url, CASE
      WHEN h IS NULL OR h = '' OR starts_with(h, '#') OR starts_with(lower(h), 'javascript:')
           OR starts_with(lower(h), 'mailto:') THEN NULL
      WHEN regexp_matches(h, '^[A-Za-z][A-Za-z0-9+.-]*:') THEN h
      WHEN starts_with(h, '/') THEN regexp_extract(src_url, '^([a-z]+://[^/?#]+)', 1) || h
      ELSE regexp_extract(src_url, '^([a-z]+://[^/?#]+)', 1)
           || regexp_extract(regexp_extract(src_url, '^[a-z]+://[^/?#]+([^?#]*)', 1), '^(.*/)', 1) || h END AS url
  FROM (SELECT canonical_url AS src_url,
               regexp_replace(unnest(regexp_extract_all(html, '(?i)<a\s(?:[^>]*?\s)?href\s*=\s*"([^"]*)"', 1)),
                              '^\s+|\s+$', '', 'g') AS h
        FROM snap WHERE mime_type = 'text/html')""", "l_") + r""",
links AS (SELECT src_url, canonical_url AS dst_url, count(*) AS n_links FROM l_canon
          WHERE canonical_url IS NOT NULL GROUP BY ALL),
edges AS (SELECT src_url, dst_url, regexp_extract(src_url, '^[a-z]+://([^/:?#]+)', 1) AS src_host,
                 regexp_extract(dst_url, '^[a-z]+://([^/:?#]+)', 1) AS dst_host, n_links FROM links)
"""

LINK_GRAPH_BUILD_SQL = f"WITH {_LINKS_SQL} SELECT * FROM edges"

INLINK_COUNTS_SQL = f"""
WITH {_LINKS_SQL}
SELECT dst_url, count(*) AS n_pages, count(DISTINCT src_host) FILTER (WHERE src_host <> dst_host) AS n_hosts,
       dst_url IN (SELECT canonical_url FROM snap) AS crawled
FROM edges GROUP BY dst_url
"""

UNCRAWLED_LINKS_SQL = f"""
WITH {_LINKS_SQL}
SELECT dst_url, dst_host, count(*) AS n_src, count(DISTINCT src_host) AS n_src_hosts
FROM edges
WHERE dst_url NOT IN (SELECT canonical_url FROM canon WHERE fetched_at IS NOT NULL AND canonical_url IS NOT NULL
                        AND (status IS NULL OR status BETWEEN 100 AND 599))
GROUP BY dst_url, dst_host
"""
