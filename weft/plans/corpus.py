"""Corpus preparation over the live text records.

Deduplication, boilerplate removal, quality signals, redaction, decontamination and
splits are row-local Spark SQL expressions where possible; cross-record work
(common lines, shared n-grams, duplicate candidates) is a grouped aggregate or an
equi-join on a hash key, never a comparison of all record pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.functions.minhash import band_keys_udf, shingle_hashes
from weft.functions.pii import redact
from weft.functions.text import (LICENSE_PHRASES, SPACE_RUN, WORD_PATTERN, char_count, lines, ngrams,
                                 normalize_space, once, run_hashes, strip_space, words)
from weft.operators.graph import connected_components
from weft.plans.records import normalized_lang, texts
from weft.session import bounded_broadcast, cut_lineage, work_dir
from weft.sources.tables import read_table

# Shingle width and Jaccard threshold for near copies.
SHINGLE_WORDS = 5
NEAR_DUP_JACCARD = 0.8
# Word n-gram width for evaluation-set contamination.
CONTAMINATION_WORDS = 8
# The same width as a power of two.
CONTAMINATION_DOUBLINGS = 3
# eval_items is a fixed set of a few hundred passages; its n-grams are broadcast below this many rows.
EVAL_NGRAM_BROADCAST_ROWS = 2_000_000
# Split shares by group hash: train below 9000 of 10000, valid below 9500, test above.
SPLIT_BUCKETS = 10_000
SPLIT_TRAIN, SPLIT_VALID = 9_000, 9_500

LIVE_TEXTS_SQL = """
SELECT record_id, version, updated_at, source, lang_hint, title, text FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY record_id ORDER BY version DESC NULLS LAST, updated_at DESC NULLS LAST,
                               text ASC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM text_records)) WHERE rn = 1 AND NOT is_deleted AND text IS NOT NULL
"""
_WS = r"[\t\n\x0B\f\r\x{85}\pZ]"


TEXT_NORMALIZE_SQL = f"""
WITH t AS ({LIVE_TEXTS_SQL}),
n AS (SELECT record_id, trim(regexp_replace(lower(text), '{_WS}+', ' ', 'g')) AS norm_text FROM t)
SELECT record_id, norm_text, CAST(length(norm_text) AS INTEGER) AS n_chars FROM n
"""


def text_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Lower-cased text with white-space runs collapsed to one space and trimmed."""
    t = texts(spark, base).select("record_id", normalize_space("text").alias("norm_text"))
    return t.select("record_id", "norm_text", char_count("norm_text").cast("int").alias("n_chars"))


WORD_COUNTS_SQL = f"""
WITH t AS ({LIVE_TEXTS_SQL}),
w AS (SELECT record_id, unnest(regexp_extract_all(lower(text), '[\\pL\\p{{Nd}}]+')) AS word FROM t)
SELECT word, COUNT(DISTINCT record_id) AS n_records, COUNT(*) AS n_occurrences FROM w GROUP BY word
"""


def word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Vocabulary: per word, the records containing it and its total occurrences."""
    w = texts(spark, base).select("record_id", F.explode(words("text")).alias("word"))
    per_record = w.groupBy("word", "record_id").agg(F.count(F.lit(1)).alias("c"))
    return per_record.groupBy("word").agg(F.count(F.lit(1)).alias("n_records"), F.sum("c").alias("n_occurrences"))


CORPUS_STATS_SQL = f"""
WITH t AS ({LIVE_TEXTS_SQL})
SELECT source,
       COALESCE(CASE WHEN regexp_extract(lower(trim(lang_hint)), '^[^-_]*') IN ('en', 'de', 'fr', 'ru')
                     THEN regexp_extract(lower(trim(lang_hint)), '^[^-_]*') END, 'unknown') AS lang,
       COUNT(*) AS n_records,
       SUM(len(regexp_extract_all(text, '[\\pL\\p{{Nd}}]+'))) AS n_words,
       SUM(length(text)) AS n_chars
FROM t GROUP BY 1, 2
"""


def corpus_stats(spark: SparkSession, base: str) -> DataFrame:
    """Records, words and characters per source and normalized language."""
    t = texts(spark, base).select(
        "source", F.coalesce(normalized_lang(F.col("lang_hint")), F.lit("unknown")).alias("lang"),
        F.size(words("text", lower=False)).alias("nw"), char_count("text").alias("nc"))
    return t.groupBy("source", "lang").agg(F.count(F.lit(1)).alias("n_records"),
                                           F.sum("nw").cast("long").alias("n_words"),
                                           F.sum("nc").cast("long").alias("n_chars"))


EXACT_DEDUP_RECORDS_SQL = f"""
WITH t AS ({LIVE_TEXTS_SQL})
SELECT MIN(record_id) AS keep_id, COUNT(*) AS n_copies FROM t GROUP BY text
"""


def _exact_groups(t: DataFrame) -> DataFrame:
    """record_id -> keep_id (smallest id with byte-identical text) via a SHA-256 text key."""
    keyed = t.select("record_id", F.sha2("text", 256).alias("h"), F.length("text").alias("len"))
    keep = keyed.groupBy("h", "len").agg(F.min("record_id").alias("keep_id"), F.count(F.lit(1)).alias("n_copies"))
    return keyed.join(keep, ["h", "len"]).select("record_id", "keep_id", "n_copies")


def exact_dedup_records(spark: SparkSession, base: str) -> DataFrame:
    """One kept record per distinct text: the smallest record id and the number of copies.

    Texts are grouped by their SHA-256 digest and length, so the shuffle carries a
    fixed-size key instead of whole texts.
    """
    t = texts(spark, base).select("record_id", F.sha2("text", 256).alias("h"), F.length("text").alias("len"))
    return t.groupBy("h", "len").agg(F.min("record_id").alias("keep_id"), F.count(F.lit(1)).alias("n_copies")).select(
        "keep_id", "n_copies")


def _near_pairs(t: DataFrame, threshold: float = NEAR_DUP_JACCARD) -> DataFrame:
    """Pairs of ``t`` (record_id, text) with shingle Jaccard >= threshold, found by MinHash LSH."""
    # Words are materialized as a column first, so the shingle lambda reads an array
    # instead of re-running the word regex for every position.
    sh = (t.select("record_id", words("text").alias("w")).where(F.size("w") > 0)
          .select("record_id", shingle_hashes(F.col("w"), SHINGLE_WORDS).alias("sh")))
    sh = cut_lineage(sh)
    bands = (sh.select("record_id", F.posexplode(band_keys_udf()(F.col("sh"))).alias("band", "key")))
    a, b = bands.alias("a"), bands.alias("b")
    cand = (a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.key") == F.col("b.key"))
                   & (F.col("a.record_id") < F.col("b.record_id")))
            .select(F.col("a.record_id").alias("id_a"), F.col("b.record_id").alias("id_b")).distinct())
    sa = sh.select(F.col("record_id").alias("id_a"), F.col("sh").alias("sa"))
    sb = sh.select(F.col("record_id").alias("id_b"), F.col("sh").alias("sb"))
    inter = F.size(F.array_intersect("sa", "sb"))
    jac = inter / (F.size("sa") + F.size("sb") - inter)
    return (cand.join(sa, "id_a").join(sb, "id_b").select("id_a", "id_b", jac.cast("double").alias("jaccard"))
            .where(F.col("jaccard") >= threshold))


def near_duplicate_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of distinct texts whose 5-word shingle sets have Jaccard similarity >= 0.8.

    Candidates come from MinHash bands (20 x 5) joined on equal band keys; every
    candidate is confirmed with the exact Jaccard of its shingle-hash sets.
    """
    t = texts(spark, base)
    keep = _exact_groups(t).where(F.col("record_id") == F.col("keep_id")).select("record_id")
    return _near_pairs(t.join(keep, "record_id", "left_semi").select("record_id", "text"))


def duplicate_cluster_labels(t: DataFrame) -> DataFrame:
    """record_id -> cluster_id (smallest id) over identical-text and near-duplicate edges."""
    groups = cut_lineage(_exact_groups(t))
    same = groups.where(F.col("record_id") != F.col("keep_id")).select(
        F.col("keep_id").alias("src"), F.col("record_id").alias("dst"))
    keep = groups.where(F.col("record_id") == F.col("keep_id")).select("record_id")
    near = _near_pairs(t.join(keep, "record_id", "left_semi").select("record_id", "text")).select(
        F.col("id_a").alias("src"), F.col("id_b").alias("dst"))
    comps = connected_components(same.unionByName(near))
    return comps.select(F.col("node").alias("record_id"), F.col("component").alias("cluster_id"))


def duplicate_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Records in a cluster of exact or near copies (two or more), labelled by the smallest id."""
    return duplicate_cluster_labels(texts(spark, base))


def _line_table(t: DataFrame) -> DataFrame:
    return t.select("record_id", F.posexplode(lines("text")).alias("pos", "line")).withColumn(
        "key", normalize_space("line"))


def strip_boilerplate(t: DataFrame, min_records: int = 3, min_share: float = 0.01) -> DataFrame:
    """Remove empty, common, license and repeated lines of each text; keep the rest in order.

    A line key (lower-cased, spaces collapsed, trimmed) is common when it occurs in at
    least ``min_records`` records and in at least ``min_share`` of all records.
    """
    n_records = t.count()
    ln = _line_table(t)
    common = (ln.select("key", "record_id").distinct().groupBy("key").agg(F.count(F.lit(1)).alias("nrec"))
              .where((F.col("nrec") >= min_records) & (F.col("nrec") >= F.lit(min_share * n_records)))
              .select("key", F.lit(True).alias("common")))
    first = Window.partitionBy("record_id", "key").orderBy("pos")
    license_hit = F.lit(False)
    for phrase in LICENSE_PHRASES:
        license_hit = license_hit | F.col("key").contains(phrase)
    marked = (ln.join(common, "key", "left")
              .withColumn("drop", (F.col("key") == "") | F.col("common").isNotNull() | license_hit)
              .withColumn("dup", F.row_number().over(first) > 1)
              .withColumn("removed", F.col("drop") | F.col("dup")))
    kept = marked.groupBy("record_id").agg(
        F.array_sort(F.collect_list(F.when(~F.col("removed"), F.struct("pos", "line")))).alias("kept"),
        F.sum(F.col("removed").cast("int")).cast("int").alias("n_removed"))
    return kept.select("record_id", F.array_join(F.transform("kept", lambda s: s["line"]), "\n").alias("text"),
                       "n_removed")


def boilerplate_line_strip(spark: SparkSession, base: str) -> DataFrame:
    """Each live text without boilerplate, license, common and repeated lines."""
    return strip_boilerplate(texts(spark, base).select("record_id", "text"))


QUALITY_SCORES_SQL = f"""
WITH t AS ({LIVE_TEXTS_SQL}),
s AS (SELECT record_id,
        regexp_extract_all(text, '[\\pL\\p{{Nd}}]+') AS w,
        length(text) AS nc,
        length(regexp_replace(text, '[\\pL\\p{{Nd}}{_WS[1:-1]}]', '', 'g')) AS nsym,
        list_filter(list_transform(string_split(text, chr(10)), lambda x: regexp_replace(x, '^{_WS}+|{_WS}+$', '', 'g')), lambda x: x <> '') AS ls
      FROM t),
m AS (SELECT record_id, CAST(len(w) AS INTEGER) AS n_words,
        CASE WHEN len(w) > 0 THEN list_sum(list_transform(w, lambda x: length(x))) / len(w) END AS mean_word_len,
        CASE WHEN nc > 0 THEN nsym / nc ELSE 0.0 END AS symbol_ratio,
        CASE WHEN len(ls) > 0 THEN (len(ls) - len(list_distinct(ls))) / len(ls) ELSE 0.0 END AS dup_line_frac
      FROM s)
SELECT *, CASE WHEN n_words < 50 THEN 'too_short' WHEN n_words > 100000 THEN 'too_long'
               WHEN mean_word_len < 3 OR mean_word_len > 10 THEN 'word_length'
               WHEN symbol_ratio > 0.1 THEN 'symbols' WHEN dup_line_frac > 0.3 THEN 'repetition' END AS reject_reason
FROM m
"""


def quality_signals(text_col: str = "text") -> dict[str, F.Column]:
    """Heuristic quality signals of a text column, as expressions."""
    nc = char_count(text_col)
    symbols = char_count(F.regexp_replace(text_col, r"(?U)[\p{L}\p{Nd}\s]+", ""))
    n = F.regexp_count(text_col, F.lit(WORD_PATTERN))
    full_lines = F.filter(F.transform(lines(text_col), lambda x: strip_space(x)), lambda x: x != "")
    return {
        "n_words": n.cast("int"),
        "mean_word_len": once(words(text_col, lower=False), lambda w: F.when(F.size(w) > 0, char_count(F.array_join(w, "")) / F.size(w))),
        "symbol_ratio": F.when(nc > 0, symbols / nc).otherwise(F.lit(0.0)),
        "dup_line_frac": once(full_lines, lambda ls: F.when(F.size(ls) > 0, (F.size(ls) - F.size(F.array_distinct(ls))) / F.size(ls)).otherwise(F.lit(0.0))),
    }


def reject_reason(n_words, mean_word_len, symbol_ratio, dup_line_frac) -> F.Column:
    """The first failed quality rule, or null."""
    return (F.when(n_words < 50, "too_short").when(n_words > 100_000, "too_long")
            .when((mean_word_len < 3) | (mean_word_len > 10), "word_length")
            .when(symbol_ratio > 0.1, "symbols").when(dup_line_frac > 0.3, "repetition"))


def rejection(text_col: str = "text") -> F.Column:
    """The first quality rule that a text fails, or null, with each signal computed once.

    A condition on the columns of :func:`quality_signals` would repeat a signal in each rule that reads it.
    """
    signals = quality_signals(text_col)
    return once(F.struct(*[c.alias(k) for k, c in signals.items()]), lambda s: reject_reason(*[s[k] for k in signals]))


def score_quality(t: DataFrame) -> DataFrame:
    s = t.select("record_id", *[c.alias(k) for k, c in quality_signals().items()])
    return s.withColumn("reject_reason", reject_reason(F.col("n_words"), F.col("mean_word_len"),
                                                       F.col("symbol_ratio"), F.col("dup_line_frac")))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Length, word-length, symbol and repetition signals per text with the first failed rule."""
    return score_quality(texts(spark, base))


def redact_texts(t: DataFrame) -> DataFrame:
    masked, counts = redact(F.col("text"))
    return t.select("record_id", masked.alias("text"), counts["email"].alias("n_email"),
                    counts["secret"].alias("n_secret"), counts["ip"].alias("n_ip"), counts["id"].alias("n_id"),
                    counts["phone"].alias("n_phone"))


def pii_redaction(spark: SparkSession, base: str) -> DataFrame:
    """Texts with e-mails, API tokens, IPs, national ids and phone numbers masked, with counts."""
    return redact_texts(texts(spark, base))


def _item_ngrams(spark: SparkSession, base: str) -> DataFrame:
    items = read_table(spark, base, "eval_items")
    g = (items.select("item_id", "suite", words("text").alias("w"))
         .select("item_id", "suite", F.explode(ngrams(F.col("w"), CONTAMINATION_WORDS)).alias("g")))
    return bounded_broadcast(g, EVAL_NGRAM_BROADCAST_ROWS)


def _suspects(spark: SparkSession, base: str, t: DataFrame) -> DataFrame:
    """Rows of ``t`` that may share an n-gram with an evaluation item: all that do, and few others.

    A text shares one only if a hash of it occurs in both, or if it is itself shorter than an n-gram.
    """
    def hashes(text: Column) -> Column:
        return once(words(text), lambda w: F.when(F.size(w) < CONTAMINATION_WORDS, F.array(F.lit(None).cast("long")))
                    .otherwise(run_hashes(w, CONTAMINATION_DOUBLINGS)))

    items = read_table(spark, base, "eval_items").select(F.explode(hashes(F.col("text"))).alias("h")).distinct()
    # Null stands for short texts, which are always looked at.
    known = bounded_broadcast(items.unionByName(spark.range(1).select(F.lit(None).cast("long").alias("h"))), EVAL_NGRAM_BROADCAST_ROWS)
    met = t.select("record_id", F.explode(hashes(F.col("text"))).alias("h"))
    found = met.join(known, met["h"].eqNullSafe(known["h"]), "left_semi").select("record_id").distinct()
    return t.join(found, "record_id", "left_semi")


def contamination_hits(spark: SparkSession, base: str, t: DataFrame) -> DataFrame:
    """(record_id, item_id, n_shared) for records sharing word 8-grams with evaluation items."""
    rec = (t.select("record_id", words("text").alias("w"))
           .select("record_id", F.explode(ngrams(F.col("w"), CONTAMINATION_WORDS)).alias("g")))
    return (rec.join(_item_ngrams(spark, base), "g")
            .groupBy("record_id", "item_id").agg(F.count(F.lit(1)).alias("n_shared")))


EVAL_DECONTAMINATION_SQL = f"""
WITH t AS ({LIVE_TEXTS_SQL}),
docs AS (SELECT 'r' AS kind, record_id AS id, regexp_extract_all(lower(text), '[\\pL\\p{{Nd}}]+') AS w FROM t
         UNION ALL SELECT 'i', item_id, regexp_extract_all(lower(text), '[\\pL\\p{{Nd}}]+') FROM eval_items),
pw AS (SELECT kind, id, len(w) AS n, unnest(w) AS word, unnest(generate_series(1, len(w))) AS pos FROM docs),
g AS (SELECT DISTINCT kind, id, array_to_string(gl, ' ') AS g FROM (
        SELECT kind, id, n, pos, list(word) OVER (PARTITION BY kind, id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS gl
        FROM pw) WHERE (n >= 8 AND pos <= n - 7) OR (n < 8 AND pos = 1))
SELECT r.id AS record_id, i.id AS item_id, COUNT(*) AS n_shared
FROM g r JOIN g i ON r.g = i.g AND r.kind = 'r' AND i.kind = 'i' GROUP BY 1, 2
"""


def eval_decontamination(spark: SparkSession, base: str) -> DataFrame:
    """Records sharing word 8-grams with evaluation items, with the number of shared n-grams."""
    return contamination_hits(spark, base, texts(spark, base))


CONTAMINATION_REPORT_SQL = f"""
WITH h AS ({EVAL_DECONTAMINATION_SQL})
SELECT suite, COUNT(DISTINCT i.item_id) AS n_items, COUNT(DISTINCT h.item_id) AS n_items_hit,
       COUNT(DISTINCT h.record_id) AS n_records_hit
FROM eval_items i LEFT JOIN h ON h.item_id = i.item_id GROUP BY suite
"""


def contamination_report(spark: SparkSession, base: str) -> DataFrame:
    """Per evaluation suite: items, items found in the corpus, and records they touch."""
    hits = eval_decontamination(spark, base)
    items = read_table(spark, base, "eval_items").select("item_id", "suite")
    j = items.join(hits, "item_id", "left")
    return j.groupBy("suite").agg(
        F.count_distinct("item_id").alias("n_items"),
        F.count_distinct(F.when(F.col("record_id").isNotNull(), F.col("item_id"))).alias("n_items_hit"),
        F.count_distinct("record_id").alias("n_records_hit"))


def split_of(group_id) -> F.Column:
    """Train/valid/test by a hash of the group id alone: stable across reruns and added data."""
    b = F.pmod(F.xxhash64(group_id), F.lit(SPLIT_BUCKETS))
    return F.when(b < SPLIT_TRAIN, "train").when(b < SPLIT_VALID, "valid").otherwise("test")


def corpus_split(spark: SparkSession, base: str) -> DataFrame:
    """Reproducible split that keeps every duplicate cluster inside one split."""
    t = texts(spark, base).select("record_id", "text")
    labels = duplicate_cluster_labels(t)
    g = t.join(labels, "record_id", "left").select(
        "record_id", F.coalesce("cluster_id", "record_id").alias("group_id"))
    return g.select("record_id", "group_id", split_of(F.col("group_id")).alias("split"))


def corpus_build(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The whole preparation: snapshot, deduplicate, strip, filter, redact, decontaminate, split, write.

    Keeps one record per duplicate cluster (its smallest id), strips boilerplate lines,
    drops texts failing a quality rule or labelled low-quality or toxic by rater
    consensus, masks personal data, drops texts sharing 8-grams with evaluation items,
    and writes Parquet partitioned by split (replacing earlier output). Returns the
    written corpus read back.
    """
    from weft.plans.ratings import consensus_labels

    out = out or work_dir(spark, "corpus_build", base) + "/corpus"
    t = cut_lineage(texts(spark, base).select("record_id", "source", "lang_hint", "text"))
    labels = duplicate_cluster_labels(t.select("record_id", "text"))
    reps = t.join(labels.where(F.col("record_id") != F.col("cluster_id")), "record_id", "left_anti")
    bad = consensus_labels(read_table(spark, base, "quality_ratings")).where(
        (F.col("quality_label") == 0) | (F.col("toxic_label") == 1)).select("record_id")
    # Each text is put together, judged and masked once: what is stored here is read by all later steps.
    stripped = cut_lineage(strip_boilerplate(reps.select("record_id", "text")).select("record_id", "text"))
    kept = stripped.where(rejection().isNull()).join(bad, "record_id", "left_anti")
    redacted = cut_lineage(redact_texts(kept).select("record_id", "text"))
    leaked = contamination_hits(spark, base, _suspects(spark, base, redacted)).select("record_id")
    clean = redacted.join(leaked, "record_id", "left_anti")
    final = (clean.join(t.select("record_id", "source", "lang_hint"), "record_id")
             .join(labels, "record_id", "left")
             .select("record_id", "source", normalized_lang(F.col("lang_hint")).alias("lang"), "text",
                     split_of(F.coalesce("cluster_id", "record_id")).alias("split")))
    final.write.mode("overwrite").partitionBy("split").parquet(out)
    return spark.read.parquet(out)
