"""Jobs on the current pages of the crawl: redirects folded, pages kept out of the corpus, broken links, page texts.

Which fetch of a page counts is decided on narrow columns; html is joined once, to the winners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.pii import redact
from weft.functions.text import words
from weft.functions.urls import url_host
from weft.plans.corpus import rejection
from weft.plans.crawl import (applicable_rules, html_text, link_graph_build, page_rows, parse_headers, policies,
                              redirect_resolution, valid_fetches)
from weft.plans.records import texts
from weft.session import cut_lineage, work_dir

REMOVED = (404, 410)
# What the corpus leaves out of a page: these elements, and those of the class "ad".
NOT_TEXT = ["script", "style", "nav", "footer"]
AD_CLASS = r'<([a-z][a-z0-9]*)\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?ad(?:\s[^"]*)?"[^>]*>'


def redirect_canonical_pages(spark: SparkSession, base: str) -> DataFrame:
    """Current pages under the URL that their redirects end at, the nodes of a link graph.

    A page with a body of its own keeps it. Otherwise the latest body among the URLs that
    redirect to it stands in; ``fetched_url`` says where it came from.
    """
    pages = page_rows(valid_fetches(spark, base))
    current = pages.groupBy("canonical_url").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("last"))
    moved = cut_lineage(redirect_resolution(spark, base).where(F.col("final_url").isNotNull())
                        .select("canonical_url", "final_url"))
    target = F.coalesce("final_url", "canonical_url")
    best = F.max(F.struct((target == F.col("canonical_url")).alias("own"), "last.fetched_at", "last.fetch_id"))
    nodes = (current.join(moved, "canonical_url", "left").groupBy(target.alias("target"))
             .agg(best.alias("best")).select("target", "best.fetch_id"))
    merged = moved.groupBy(F.col("final_url").alias("target")).agg(F.count(F.lit(1)).alias("n_redirects"))
    return pages.join(nodes.join(merged, "target", "left"), "fetch_id").select(
        F.col("target").alias("canonical_url"), url_host("target").alias("host"),
        F.col("canonical_url").alias("fetched_url"), "fetch_id", "fetched_at", "mime_type", "html",
        F.coalesce("n_redirects", F.lit(0)).cast("long").alias("n_redirects"))


def noindex_pages(spark: SparkSession, base: str) -> DataFrame:
    """Current pages that a robots header or a host rule keeps out of the text corpus."""
    fetched = valid_fetches(spark, base).where((F.col("status") == 200) & F.col("html").isNotNull())
    by_header = F.coalesce(parse_headers(F.col("headers"))["noindex"], F.lit(False))
    last = F.max(F.struct("fetched_at", "fetch_id", "host", by_header.alias("by_header")))
    pages = cut_lineage(fetched.groupBy("canonical_url").agg(last.alias("last")).select("canonical_url", "last.*"))
    rules = policies(spark, base).where(F.col("action") == "noindex")
    ruled = applicable_rules(pages, rules).select("fetch_id", F.lit(True).alias("by_rule")).distinct()
    return (pages.join(ruled, "fetch_id", "left")
            .select("canonical_url", "fetch_id", "by_header", F.coalesce("by_rule", F.lit(False)).alias("by_rule"))
            .where(F.col("by_header") | F.col("by_rule")))


def broken_links(spark: SparkSession, base: str) -> DataFrame:
    """Links of current pages that lead to a removed page or into a redirect loop."""
    redirects = redirect_resolution(spark, base).select(F.col("canonical_url").alias("dst_url"), "final_url", "cycle")
    last = F.max(F.struct("fetched_at", "fetch_id", "status"))
    removed = (valid_fetches(spark, base).groupBy("canonical_url").agg(last.alias("last"))
               .select(F.col("canonical_url").alias("end_url"), "last.status").where(F.col("status").isin(*REMOVED)))
    looped = F.coalesce("cycle", F.lit(False))
    end = F.when(~looped, F.coalesce("final_url", "dst_url"))
    led = (link_graph_build(spark, base).join(redirects, "dst_url", "left")
           .select("src_url", "dst_url", "n_links", end.alias("end_url")))
    return (led.join(removed, "end_url", "left").where(F.col("end_url").isNull() | F.col("status").isNotNull())
            .select("src_url", "dst_url", "n_links", "end_url", "status"))


def page_corpus_feed(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One cleaned corpus of collected records and crawled html pages, written to ``out`` and read back.

    Pages keep all text outside scripts, styles, menus, footers and adverts. Texts of the same words
    are copies, of which a record stays before a page. Texts that fail a
    quality rule go; personal data in the others is masked.
    """
    out = out or work_dir(spark, "page_corpus_feed", base) + "/corpus"
    records = texts(spark, base).select(F.lit("record").alias("origin"), "record_id", F.lit("").alias("url"), "text")
    fetched = page_rows(valid_fetches(spark, base))
    last = F.max(F.struct("fetched_at", "fetch_id", "mime_type"))
    current = (fetched.groupBy("canonical_url").agg(last.alias("last"))
               .where(F.col("last.mime_type") == "text/html").select("last.fetch_id"))
    wanted = current.join(noindex_pages(spark, base), "fetch_id", "left_anti")
    pages = fetched.join(wanted, "fetch_id", "left_semi").select(
        F.lit("page").alias("origin"), F.lit(None).cast("long").alias("record_id"), F.col("canonical_url").alias("url"),
        html_text(F.col("html"), NOT_TEXT, AD_CLASS)[1].alias("text"))
    both = cut_lineage(records.unionByName(pages).withColumn("copy_key", F.sha2(F.array_join(words("text"), " "), 256)))
    kept = both.groupBy("copy_key").agg(F.min(F.struct(F.col("record_id").isNull().alias("page"), "record_id", "url")).alias("k"))
    first = kept.select("copy_key", "k.record_id", "k.url")
    unique = both.join(first, [both["copy_key"] == first["copy_key"], both["url"] == first["url"],
                               both["record_id"].eqNullSafe(first["record_id"])], "left_semi")
    judged = unique.where(rejection().isNull())
    source_id = F.coalesce(F.col("record_id").cast("string"), "url")
    judged.select("origin", source_id.alias("source_id"), redact(F.col("text"))[0].alias("text")) \
        .write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
