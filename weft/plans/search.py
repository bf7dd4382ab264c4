"""Full-text search over the live text records, ranked by BM25."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.text import words
from weft.operators.topk import top_k
from weft.plans.corpus import LIVE_TEXTS_SQL
from weft.plans.records import texts
from weft.session import bounded_broadcast, cut_lineage
from weft.sources.tables import read_table

# BM25: how soon repeats of a word stop to count, and how much long texts are held back.
K1, B = 1.2, 0.75
RESULTS = 10
# Questions are a fixed set; their words are broadcast up to this many rows.
QUESTION_WORDS = 1_000_000

QUESTION_RETRIEVAL_SQL = f"""
WITH t AS ({LIVE_TEXTS_SQL}),
w AS (SELECT record_id, regexp_extract_all(lower(text), '[\\pL\\p{{Nd}}]+') AS w FROM t),
d AS (SELECT record_id, w, len(w) AS size FROM w WHERE len(w) > 0),
q AS (SELECT DISTINCT item_id, unnest(regexp_extract_all(lower(text), '[\\pL\\p{{Nd}}]+')) AS word FROM eval_items),
f AS (SELECT record_id, size, word, count(*) AS f FROM (SELECT record_id, size, unnest(w) AS word FROM d) GROUP BY ALL),
n AS (SELECT word, count(*) AS n FROM f GROUP BY word),
a AS (SELECT count(*) AS total, avg(size) AS mean FROM d),
s AS (SELECT item_id, record_id,
             round(sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * size / mean)), 9) AS score
      FROM q JOIN f USING (word) JOIN n USING (word), a GROUP BY ALL),
r AS (SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, record_id) AS rank, record_id, score FROM s)
SELECT item_id, CAST(rank AS INTEGER) AS rank, record_id, score FROM r WHERE rank <= 10
"""


def question_retrieval(spark: SparkSession, base: str) -> DataFrame:
    """The ten records that match each evaluation question best."""
    docs = texts(spark, base).select("record_id", words("text").alias("w")).withColumn("size", F.size("w")).where("size > 0")
    questions = read_table(spark, base, "eval_items").select("item_id", F.explode(words("text")).alias("word")).distinct()
    asked = bounded_broadcast(questions.select("word").distinct(), QUESTION_WORDS)
    found = cut_lineage(docs.select("record_id", "size", F.explode("w").alias("word")).join(asked, "word")
                        .groupBy("record_id", "size", "word").agg(F.count(F.lit(1)).alias("f")))
    total, mean = docs.agg(F.count(F.lit(1)), F.avg("size")).first()
    n = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    weight = F.log(1 + (F.lit(total) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighted = bounded_broadcast(questions.join(n, "word").select("item_id", "word", weight.alias("weight")), QUESTION_WORDS)
    score = F.col("weight") * (K1 + 1) * F.col("f") / (F.col("f") + K1 * (1 - B) + K1 * B * F.col("size") / F.lit(mean))
    scores = found.join(weighted, "word").groupBy("item_id", "record_id").agg(F.round(F.sum(score), 9).alias("score"))
    best = top_k(scores, ["item_id"], [F.desc("score"), F.asc("record_id")], RESULTS, salt_col="record_id")
    return best.select("item_id", "rank", "record_id", "score")
