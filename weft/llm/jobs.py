"""Jobs that run the operators of this package over the tables of a folder.

Each takes ``(spark, base)`` and returns a DataFrame. Tokenizer files are read from the folder named
by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm import (importance_sampling, language_id, secret_scan, sentence_pieces, simhash, site_style_tree,
                      template_match, token_counts, toxicity, url_filter)
from weft.session import bounded_broadcast, work_dir
from weft.sources.tables import read_table

TOKEN_LIMIT = 2048
QUALITY_SHARE = 0.8
TOXIC_FROM = 0.3
URL_RULES = [
    url_filter.UrlRule("allow", "com"), url_filter.UrlRule("block", "example.com", "/en/"),
    url_filter.UrlRule("allow", "www.example.com", "/en/"), url_filter.UrlRule("block", "net", "/es/"),
    url_filter.UrlRule("block", "net", "/fr/"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def new_ledger(spark: SparkSession) -> str:
    """Path of a ledger of its own, for a scan that starts afresh."""
    return f"{work_dir(spark, 'secret-ledger')}/{uuid4().hex}"


def secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every text: counts by kind, all spans, and a digest of those of the three basic kinds."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    basic = ("assign", "access", "hex")

    def kind(s: Column) -> Column:
        return F.substring_index(s["rule"], ":", 1)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")

    def count(name: str) -> Column:
        return F.size(F.filter("spans", lambda s: kind(s) == name)).cast("long").alias(f"n_{name}")

    found = secret_scan.scan_versions(docs, new_ledger(spark))
    return found.select("doc_id", *map(count, basic),
                        F.sha2(listed(F.filter("spans", lambda s: kind(s).isin(*basic))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def piece_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of every text, and the SHA-256 of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    tokens = sentence_pieces.encode(read_table(spark, base, "documents"), model)
    return sentence_pieces.decode(tokens, model).select(
        F.col("id").alias("doc_id"), "tokens", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2("text", 256).alias("decoded_sha256"))


def benchmark_items(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "benchmark").select(F.col("item_id").alias("id"), "text")


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, also with other numbers and names."""
    docs = read_table(spark, base, "documents").select(F.col("doc_id").alias("id"), "text")
    found = template_match.find_benchmark_passages(docs, benchmark_items(spark, base))
    return found.select(F.col("id").alias("doc_id"), "item_id", "n_windows")


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates."""
    groups = simhash.near_duplicate_groups(read_table(spark, base, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("group_id").alias("component_id"))


def quality_sample(spark: SparkSession, base: str) -> DataFrame:
    """Four fifths of all documents, drawn by their likeness to those labelled as good."""
    good = read_table(spark, base, "labels").where("quality = 1").select("doc_id")
    drawn = importance_sampling.resample(read_table(spark, base, "documents"), good, QUALITY_SHARE)
    return drawn.withColumnRenamed("id", "doc_id")


def token_budget(spark: SparkSession, base: str) -> DataFrame:
    """Size of every text in bytes and tokens, and whether it exceeds the context of a model."""
    counts = token_counts.count_tokens(read_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every text; a fifth of the documents is held out of learning."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang", language_id.held_out(F.col("doc_id")).alias("held_out"))
    profiles = language_id.learn_profiles(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language_id.detect_language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page."""
    pages = site_style_tree.extract_text(read_table(spark, base, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the words in it."""
    pages = read_table(spark, base, "pages")
    judged = url_filter.judge_urls(pages.select("page_id", "url"), URL_RULES, url_filter.text_word_counts(F.col("html"), pages))
    return judged.select("page_id", "host", "path", "rule", "verdict", "allow_odds")


def toxic_texts(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every text; a quarter of the documents is held out of learning."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, base, "labels").where(~held_out).select("doc_id", "toxic")
    model = toxicity.learn_model(docs.join(bounded_broadcast(labels, 1_000_000), "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
