"""URL filter: listed rules first, and for all other URLs a classifier that reads the words in them.

Names such as ``cheapflightdeals`` hide their words, so host names are split into the likeliest
sequence of words (Viterbi over word frequencies). Multinomial naive Bayes then weighs the words of
host and path. It learns from the URLs that the rules decide.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.llm.site_style_tree import url_host
from weft.session import bounded_broadcast, cut_lineage

# Longest word looked for in a name.
WORD_CHARS = 24
# Words are hashed to this many features, which bounds the model.
FEATURES = 1 << 16


@dataclass(frozen=True)
class UrlRule:
    """Verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_path(url: Column) -> Column:
    """Path of a URL: what follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """Struct ``rule, verdict`` of the longest rule that fits, or null."""
    fits = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def text_word_counts(texts: Column, rows: DataFrame) -> DataFrame:
    """``word, n`` over the text outside the tags of all ``rows``, in lower case."""
    words = F.split(F.lower(F.regexp_replace(texts, r"<[^>]*>", " ")), r"[^\p{L}\p{M}]+")
    return rows.select(F.explode(words).alias("word")).where("word != ''").groupBy("word").agg(F.count("*").alias("n"))


def likeliest_words(name: str, counts: dict[str, int], total: int) -> list[str]:
    """Split of ``name`` with the largest product of word frequencies.

    A stretch without known words costs more with each character, so known words are preferred.
    """
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - WORD_CHARS), end):
            word = name[start:end]
            weight = math.log(counts[word] / total) if word in counts else -math.log(total + 1) - 5.0 * len(word)
            options.append((best[start][0] + weight, start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """``name, words`` for each distinct ``name``, with the frequencies of ``word_counts`` (``word, n``).

    Every part of a name is joined with the counts, so the vocabulary may have any size.
    """
    size = F.length("name")
    parts = F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(1), size), lambda i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(WORD_CHARS), size - i + 1)), lambda n: F.substring(F.col("name"), i, n)))))
    total = word_counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] + 1

    @F.pandas_udf("array<string>")
    def split(names: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([likeliest_words(name, {k["word"]: k["n"] for k in ks}, total) for name, ks in zip(names, known)])

    return (names.select("name").where("name != ''").distinct().select("name", F.explode(parts).alias("word"))
            .join(word_counts, "word", "left")
            .groupBy("name").agg(F.collect_list(F.when(F.col("n").isNotNull(), F.struct("word", "n"))).alias("known"))
            .select("name", split("name", "known").alias("words")))


def _features(words: Column) -> Column:
    return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(FEATURES)).cast("int"))


def naive_bayes(rows: DataFrame) -> tuple[float, np.ndarray]:
    """Prior log odds of ``allow`` against ``block`` and those of each feature, from ``_features, verdict``."""
    n = {r["verdict"]: r["count"] for r in rows.groupBy("verdict").count().collect()}
    counts = {v: np.ones(FEATURES) for v in ("allow", "block")}
    for verdict, feature, count in rows.select("verdict", F.explode("_features").alias("f")).groupBy("verdict", "f").count().collect():
        counts[verdict][feature] += count
    odds = np.log(counts["allow"] / counts["allow"].sum()) - np.log(counts["block"] / counts["block"].sum())
    return math.log((n.get("allow", 0) + 1) / (n.get("block", 0) + 1)), odds


def judge_urls(pages: DataFrame, rules: list[UrlRule], word_counts: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host, path, rule, verdict, allow_odds``.

    ``rule`` is the longest rule that fits and gives the verdict; without one it is null and the
    classifier decides between ``allow`` and ``block``; ``allow_odds`` is its log odds, in any case.
    Even odds allow. Null URLs and those without ``://`` have an empty host and path. Repeated rows
    stay; existing columns with these names are replaced.
    """
    pages = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    pages = pages.withColumn("_fit", matching_rule(F.col("host"), F.col("path"), rules))
    urls = pages.select("host", "path", "_fit.verdict")
    labels = urls.select("host").distinct().select("host", F.explode(F.split("host", r"[^\p{L}\p{M}]+")).alias("name"))
    words = segment_names(labels, word_counts)
    host_words = (labels.join(words, "name").groupBy("host")
                  .agg(F.sort_array(F.flatten(F.collect_list("words"))).alias("_words")))
    hosts = bounded_broadcast(cut_lineage(host_words), 1_000_000)
    path_words = F.filter(F.split(F.lower("path"), r"[^\p{L}\p{M}]+"), lambda w: w != "")

    def with_features(rows: DataFrame) -> DataFrame:
        return rows.join(hosts, "host", "left").withColumn("_features", _features(F.concat(
            F.coalesce("_words", F.array().cast("array<string>")), F.transform(path_words, lambda w: F.concat(F.lit("/"), w)))))

    prior, odds = naive_bayes(with_features(urls.where("verdict is not null")).select("_features", "verdict"))

    @F.pandas_udf("double")
    def allow_odds(features: pd.Series) -> pd.Series:
        return features.map(lambda f: prior + float(odds[f].sum()) if len(f) else prior)

    return (with_features(pages).withColumn("allow_odds", allow_odds("_features"))
            .withColumn("rule", F.col("_fit.rule"))
            .withColumn("verdict", F.coalesce("_fit.verdict", F.when(F.col("allow_odds") < 0, "block").otherwise("allow")))
            .drop("_fit", "_words", "_features"))
