"""Text classifiers trained with MLlib: quality, toxicity and language.

Features are hashed word counts weighted by IDF, hashed character trigrams (present
or not), and a few dense text statistics: length, word shape, symbol, digit and
capital shares, repeated lines and the shares of letters typical of German, French
and Russian. HashingTF needs no vocabulary pass, so the feature size is fixed however
large the corpus; it is kept small because every L-BFGS iteration aggregates a dense
gradient of that size per partition. Models are logistic regressions. About a fifth
of the labelled records,
picked by a hash of record_id, are held out. The held-out score is written next to the
saved model: accuracy for language, else the area under the ROC curve on held-out records
of which two or more raters think alike, since single raters err too often for a fair test.
Every live record with text is scored.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.text import char_count, words
from weft.plans.corpus import quality_signals
from weft.plans.ratings import consensus_labels, counted_ratings
from weft.plans.records import normalized_lang, texts
from weft.session import cut_lineage, work_dir
from weft.sources.tables import read_table

# Share of labelled records held out for evaluation: hash bucket < 2 of 10.
HOLDOUT_BUCKETS, HOLDOUT_TAKEN = 10, 2
WORD_FEATURES = 1 << 16
CHAR_FEATURES = 1 << 14
LANGUAGES = ["en", "de", "fr", "ru"]
# L-BFGS iterations of the logistic regressions; each is one pass over the cached features.
MAX_ITER = 50


def held_out(record_id: str | Column = "record_id") -> Column:
    """True for the fixed fifth of records used only for evaluation."""
    c = F.col(record_id) if isinstance(record_id, str) else record_id
    return F.pmod(F.xxhash64(c), F.lit(HOLDOUT_BUCKETS)) < HOLDOUT_TAKEN


def _feature_stages(char_trigrams: bool = True) -> list:
    """Feature pipeline over the columns of ``with_features``; character trigrams help quality and language, not toxicity (word-borne)."""
    idf = IDF(inputCol="_wtf", outputCol="_widf", minDocFreq=2)
    if not char_trigrams:
        return [idf, VectorAssembler(inputCols=["_widf", "_signals"], outputCol="features")]
    return [
        idf,
        HashingTF(inputCol="_trigrams", outputCol="_ctf", numFeatures=CHAR_FEATURES, binary=True),
        VectorAssembler(inputCols=["_widf", "_ctf", "_signals"], outputCol="features"),
    ]


def _trigram_codes(texts: pd.Series) -> pd.Series:
    def codes(text: str) -> np.ndarray:
        c = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        c = c[c != ord("\n")]
        return np.unique((c[:-2] * np.uint32(0x9E3779B1) + c[1:-1]) * np.uint32(0x85EBCA6B) + c[2:]).view(np.int32)
    return texts.map(codes)


def distinct_trigrams(text: str | Column) -> Column:
    """A number for each different run of three characters of a text, line breaks left out."""
    return F.pandas_udf(_trigram_codes, "array<int>")(text)


# Letter classes that tell the corpus languages apart: German, French and Cyrillic letters.
LANGUAGE_LETTERS = {"de": "[äöüßÄÖÜ]", "fr": "[éèêëàâçîïôûùÉÈÀÇ]", "ru": r"(?![\x00-\x7F])\p{IsCyrillic}"}


def with_signals(docs: DataFrame) -> DataFrame:
    """Adds ``_signals``: dense text statistics (length, word shape, symbols, repetition, letter classes).

    All are native expressions over the whole text, computed in one projection.
    """
    q = quality_signals("text")
    nc = F.greatest(char_count("text"), F.lit(1))
    share = [F.regexp_count("text", F.lit(p)) / nc for p in LANGUAGE_LETTERS.values()]
    digits = F.regexp_count("text", F.lit(r"\p{Nd}")) / nc
    upper = F.regexp_count("text", F.lit(r"\p{Lu}")) / nc
    vals = [F.log1p(q["n_words"].cast("double")), F.coalesce(q["mean_word_len"], F.lit(0.0)),
            q["symbol_ratio"], q["dup_line_frac"], F.log1p(nc.cast("double")), digits, upper, *share]
    return docs.withColumn("_signals", array_to_vector(F.array(*[v.cast("double") for v in vals])))


def with_features(docs: DataFrame, char_trigrams: bool = True) -> DataFrame:
    """What the models read, in place of ``text``: ``_signals``, hashed word counts ``_wtf`` and ``_trigrams``.

    All that takes a pass over the characters is done here, so that training and scoring needn't repeat it.
    """
    rows = with_signals(docs).withColumn("_words", words("text"))
    if char_trigrams:
        rows = rows.withColumn("_trigrams", distinct_trigrams(F.lower("text")))
    return HashingTF(inputCol="_words", outputCol="_wtf", numFeatures=WORD_FEATURES).transform(rows).drop("_words", "text")


def _fit(stages: list, regression: LogisticRegression, rows: DataFrame) -> PipelineModel:
    """Feature stages and a regression fitted to ``rows``.

    The features are stored in between, without the names that the assembler gives to each of them. Otherwise Spark
    would send the fitted stages and tens of thousands of names with every step of the regression.
    """
    features = Pipeline(stages=stages).fit(rows)
    ready = cut_lineage(features.transform(rows).select("label", "features").withMetadata("features", {}))
    return PipelineModel(stages=features.stages + [regression.fit(ready)])


def _save(spark: SparkSession, model: PipelineModel, root: str, metrics: dict) -> None:
    model.write().overwrite().save(f"{root}/model")
    spark.createDataFrame([(json.dumps(metrics, sort_keys=True),)], "metrics string") \
        .write.mode("overwrite").json(f"{root}/metrics")


def agreed_labels(ratings: DataFrame, value: str) -> DataFrame:
    """``record_id`` of records that two or more raters gave a ``value``, all of them the same."""
    given = counted_ratings(ratings).groupBy("record_id").agg(
        F.count(value).alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
    return given.where((F.col("n") >= 2) & (F.col("low") == F.col("high"))).select("record_id")


def train_binary(spark: SparkSession, base: str, value: str, job: str, reg: float = 0.01,
                 char_trigrams: bool = True) -> tuple[DataFrame, dict]:
    """Train on the consensus of the rating ``value``; return ``record_id, p, held_out`` and held-out figures.

    The figures are the area under the ROC curve, null if all agreed labels are equal, and the
    number of held-out records in the rarer class.
    """
    docs, ratings = _docs(spark, base, char_trigrams), read_table(spark, base, "quality_ratings")
    labels = consensus_labels(ratings).select("record_id", F.col(f"{value}_label").cast("double").alias("label"))
    labelled = cut_lineage(docs.join(labels.dropna(), "record_id"))
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
                            maxIter=MAX_ITER, probabilityCol="_prob")
    model = _fit(_feature_stages(char_trigrams), lr, labelled.where(~held_out()))
    test = cut_lineage(model.transform(labelled.where(held_out()).join(agreed_labels(ratings, value), "record_id", "left_semi"))
                       .select("label", "rawPrediction"))
    rarer = min(test.where(F.col("label") == x).count() for x in (0, 1))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                        metricName="areaUnderROC").evaluate(test) if rarer else None
    figures = {"held_out_auc": auc, "rarer_class": rarer, "label": f"{value}_label"}
    _save(spark, model, work_dir(spark, job, base), figures)
    scored = model.transform(docs).select("record_id", vector_to_array("_prob")[1].alias("p"))
    kept_out = labelled.where(held_out()).select("record_id", F.lit(True).alias("held_out"))
    return scored.join(kept_out, "record_id", "left").withColumn("held_out", F.coalesce("held_out", F.lit(False))), figures


def _docs(spark: SparkSession, base: str, char_trigrams: bool = True) -> DataFrame:
    """Features of live records with text, materialized once: training and scoring both read them."""
    return cut_lineage(with_features(texts(spark, base).select("record_id", "text", "lang_hint"), char_trigrams))


def quality_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Probability and 0/1 prediction of good quality for every live record with text."""
    scored, _ = train_binary(spark, base, "quality", "quality_classifier")
    return scored.select("record_id", F.col("p").alias("p_quality"),
                         (F.col("p") >= 0.5).cast("int").alias("quality_pred"), "held_out")


def toxicity_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Probability and 0/1 prediction of toxicity for every live record with text."""
    scored, _ = train_binary(spark, base, "toxic", "toxicity_classifier", char_trigrams=False)
    return scored.select("record_id", F.col("p").alias("p_toxic"),
                         (F.col("p") >= 0.5).cast("int").alias("toxic_pred"), "held_out")


def language_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language (en, de, fr or ru) and its probability for every live record with text.

    Trained on normalized language hints, which are noisy; held-out accuracy against
    the hints is written next to the model.
    """
    docs = _docs(spark, base).withColumn("lang", normalized_lang(F.col("lang_hint")))
    lab = docs.where(F.col("lang").isin(*LANGUAGES))
    indexer = StringIndexer(inputCol="lang", outputCol="label", stringOrderType="alphabetAsc")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=MAX_ITER,
                            family="multinomial", probabilityCol="_prob")
    model = _fit([indexer] + _feature_stages(), lr, lab.where(~held_out()))
    classes = model.stages[0].labels
    test = model.transform(lab.where(held_out()))
    acc = test.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    _save(spark, model, work_dir(spark, "language_classifier", base), {"held_out_accuracy": acc})
    scoring = PipelineModel(stages=model.stages[1:])
    probs = scoring.transform(docs).select("record_id", vector_to_array("_prob").alias("pr"))
    best = F.array_max(F.col("pr"))
    names = F.array(*[F.lit(c) for c in classes])
    return probs.select("record_id", F.element_at(names, F.array_position(F.col("pr"), best).cast("int"))
                        .alias("lang_pred"), best.alias("confidence"))
