"""Quality selection by importance resampling: prefer raw texts that look like the target texts.

Two generative models, one of the labelled good texts and one of the whole corpus, give each
hashed word and word pair a probability. The log ratio of both, summed over a text, says how much
likelier the text is under the target. Adding Gumbel noise and keeping the largest k values draws
k texts without replacement, each with a chance in proportion to that ratio.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.llm.batches import in_small_batches
from weft.llm.shingles import ascii_words, shingle_hashes
from weft.session import cut_lineage

BUCKETS = 10_000
# Labelled target texts used to fit the target model, at most: those with the smallest id hashes.
MAX_TARGET_DOCS = 50_000
# Bins of one pass over the scores when the k-th largest is looked for.
BINS = 1000


def _bucket_ids(text: str | None, buckets: int) -> Iterator[np.ndarray]:
    """Hash buckets of the words and neighbouring word pairs of ``text``, in blocks."""
    words = ascii_words(text)
    for size in (1, 2)[:len(words)]:
        for hashes in shingle_hashes(words, size):
            yield (hashes % np.uint64(buckets)).astype(np.int64)


def corpus_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Bucket counts over the column ``text`` of all rows; the result has ``buckets`` numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for ids in _bucket_ids(text.as_py(), buckets):
                    total += np.bincount(ids, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": seen, "n": total[seen]})

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for bucket, n in rows.collect():
        out[bucket] = n
    return out


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of target over raw probability of each bucket, with one added to every count."""
    return np.log((target + 1) / (target + 1).sum()) - np.log((raw + 1) / (raw + 1).sum())


def gumbel(id_column: Column, seed: int) -> Column:
    """Gumbel noise that depends on the id and seed only, so a lost task draws the same again."""
    uniform = (F.shiftrightunsigned(F.xxhash64(id_column, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(-F.log(uniform))


def top_k_threshold(values: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of ``column``, found by counting in ever finer bins."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / BINS
        if low + width == low or high - width == high:
            return low
        bins = F.least(F.floor((F.col(column) - low) / width), F.lit(BINS - 1))
        rows = (values.where(F.col(column).between(low, high)).groupBy(bins.alias("bin"))
                .agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect())
        for r in sorted(rows, key=lambda r: -r["bin"]):
            if k <= r["n"]:
                low, high = r["low"], r["high"]
                break
            k -= r["n"]
    return low


def resample(docs: DataFrame, target_ids: DataFrame, share: float, seed: int = 42, id_col: str = "doc_id",
             text_col: str = "text", buckets: int = BUCKETS, max_target_docs: int = MAX_TARGET_DOCS) -> DataFrame:
    """Draw ``share`` of the rows of ``docs``; returns ``id, log_ratio, sampling_key`` of those drawn.

    ``target_ids`` has one column with the ids of good texts. The target model is fitted on at
    most ``max_target_docs`` of them; the raw model and the draw cover every row. Null, empty
    and blank texts have ratio 0. Ids name the draw's noise: rows with equal ids and texts are
    drawn together, and so are rows with equal keys at the threshold. Without target ids both
    models are flat towards each other and the draw follows the noise and the corpus alone.
    """
    docs = in_small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    wanted = (target_ids.toDF("id").dropna().distinct()
              .orderBy(F.xxhash64("id"), "id").limit(max_target_docs))
    target = corpus_counts(docs.join(F.broadcast(wanted), "id", "left_semi"), buckets)
    ratios = log_ratios(target, corpus_counts(docs, buckets))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [sum(float(ratios[ids].sum()) for ids in _bucket_ids(t.as_py(), buckets)) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sums, pa.float64())], ["id", "log_ratio"])

    scored = docs.mapInArrow(score, f"id {docs.schema['id'].dataType.simpleString()}, log_ratio double")
    scored = cut_lineage(scored.withColumn("sampling_key", F.col("log_ratio") + gumbel(F.col("id"), seed)))
    k = round(share * scored.count())
    if not k:
        return scored.limit(0)
    return scored.where(F.col("sampling_key") >= top_k_threshold(scored, "sampling_key", k))
