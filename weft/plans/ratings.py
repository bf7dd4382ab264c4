"""Human ratings: consensus labels per record and agreement per rater.

Only a rater's latest rating of a record counts. All steps are grouped
aggregates keyed by record or rater, combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators.rows import desc, pick_first
from weft.sources.tables import read_table

_COUNTED_SQL = """
SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY record_id, rater ORDER BY rated_at DESC, rating_id DESC) rn
               FROM quality_ratings) WHERE rn = 1
"""


def counted_ratings(ratings: DataFrame) -> DataFrame:
    """Each rater's latest rating of each record (latest rated_at, then larger rating_id)."""
    return pick_first(ratings, ["record_id", "rater"], desc("rated_at", "timestamp") + desc("rating_id"),
                      ["rating_id", "quality", "toxic", "rated_at"])


def _majority(df: DataFrame, value: str, name: str) -> DataFrame:
    """Per record, the value held by more counted ratings than any other value; null on a tie."""
    counts = df.where(F.col(value).isNotNull()).groupBy("record_id", value).agg(F.count(F.lit(1)).alias("c"))
    best = counts.groupBy("record_id").agg(F.max(F.struct("c", value)).alias("top"), F.max("c").alias("mx"),
                                           F.count(F.lit(1)).alias("_k"))
    ties = counts.join(best.select("record_id", "mx"), "record_id").where(F.col("c") == F.col("mx")).groupBy(
        "record_id").agg(F.count(F.lit(1)).alias("n_top"))
    return best.join(ties, "record_id").select(
        "record_id", F.when(F.col("n_top") == 1, F.col(f"top.{value}")).cast("int").alias(name))


LABEL_CONSENSUS_SQL = f"""
WITH c AS ({_COUNTED_SQL}),
q AS (SELECT record_id, quality AS v, COUNT(*) AS n FROM c GROUP BY 1, 2),
t AS (SELECT record_id, toxic AS v, COUNT(*) AS n FROM c WHERE toxic IS NOT NULL GROUP BY 1, 2),
qm AS (SELECT record_id, CASE WHEN COUNT(*) FILTER (WHERE n = mx) = 1 THEN MAX(v) FILTER (WHERE n = mx) END AS lbl
       FROM (SELECT *, MAX(n) OVER (PARTITION BY record_id) mx FROM q) GROUP BY 1),
tm AS (SELECT record_id, CASE WHEN COUNT(*) FILTER (WHERE n = mx) = 1 THEN MAX(v) FILTER (WHERE n = mx) END AS lbl
       FROM (SELECT *, MAX(n) OVER (PARTITION BY record_id) mx FROM t) GROUP BY 1)
SELECT r.record_id, CAST(r.n AS INTEGER) AS n_raters, CAST(qm.lbl AS INTEGER) AS quality_label,
       CAST(tm.lbl AS INTEGER) AS toxic_label
FROM (SELECT record_id, COUNT(*) n FROM c GROUP BY 1) r
LEFT JOIN qm ON qm.record_id = r.record_id LEFT JOIN tm ON tm.record_id = r.record_id
"""


def consensus_labels(ratings: DataFrame) -> DataFrame:
    """record_id, n_raters, quality_label, toxic_label from raw rating rows."""
    c = counted_ratings(ratings)
    n = c.groupBy("record_id").agg(F.count(F.lit(1)).cast("int").alias("n_raters"))
    return (n.join(_majority(c, "quality", "quality_label"), "record_id", "left")
            .join(_majority(c, "toxic", "toxic_label"), "record_id", "left"))


def label_consensus(spark: SparkSession, base: str) -> DataFrame:
    """One consensus quality and toxicity label per rated record (majority of latest ratings)."""
    return consensus_labels(read_table(spark, base, "quality_ratings"))


RATER_AGREEMENT_SQL = f"""
WITH c AS ({_COUNTED_SQL}),
x AS (SELECT a.rater, a.record_id, a.quality AS mine,
             COUNT(b.rater) AS n_others,
             COUNT(b.rater) FILTER (WHERE b.quality = 1) AS o1,
             COUNT(b.rater) FILTER (WHERE b.quality = 0) AS o0
      FROM c a LEFT JOIN c b ON a.record_id = b.record_id AND a.rater <> b.rater GROUP BY 1, 2, 3),
y AS (SELECT *, CASE WHEN o1 * 2 > n_others THEN 1 WHEN o0 * 2 > n_others THEN 0 END AS maj FROM x)
SELECT rater, COUNT(*) AS n_rated, COUNT(maj) AS n_compared,
       CASE WHEN COUNT(maj) > 0 THEN AVG(CASE WHEN maj IS NOT NULL THEN CAST(mine = maj AS INTEGER) END) END AS agreement
FROM y GROUP BY rater
"""


def rater_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Per rater: records rated, records with a strict majority among the other raters, agreement rate.

    Per record the counts of each quality value are aggregated once; a rater's
    "others" counts are those minus the rater's own rating, so no rater pairs are formed.
    """
    c = counted_ratings(read_table(spark, base, "quality_ratings"))
    per_value = c.groupBy("record_id", "quality").agg(F.count(F.lit(1)).alias("cnt"))
    per_record = per_value.groupBy("record_id").agg(
        F.map_from_entries(F.collect_list(F.struct("quality", "cnt"))).alias("counts"),
        F.sum("cnt").alias("n"))
    j = c.select("record_id", "rater", "quality").join(per_record, "record_id")
    others = F.col("n") - 1
    majority_entries = F.filter(
        F.map_entries("counts"),
        lambda e: ((e["value"] - F.when(e["key"] == F.col("quality"), 1).otherwise(0)) * 2 > others) & (others > 0))
    maj = F.try_element_at(F.transform(majority_entries, lambda e: e["key"]), F.lit(1))
    y = j.select("rater", "quality", maj.alias("maj"))
    return y.groupBy("rater").agg(
        F.count(F.lit(1)).alias("n_rated"), F.count("maj").alias("n_compared"),
        F.avg(F.when(F.col("maj").isNotNull(), (F.col("quality") == F.col("maj")).cast("int"))).alias("agreement"))
