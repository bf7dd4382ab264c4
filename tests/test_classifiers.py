import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from weft.plans import classifiers
from weft.plans.records import texts
from weft.session import work_dir


def _metrics(spark, job, base):
    return json.loads(spark.read.json(work_dir(spark, job, base) + "/metrics").first()["metrics"])


@pytest.mark.parametrize("job,p,pred", [
    (classifiers.quality_classifier, "p_quality", "quality_pred"),
    (classifiers.toxicity_classifier, "p_toxic", "toxic_pred"),
])
def test_binary_classifiers(spark, job, p, pred):
    base = sf_dir("sf0.01")
    out = job(spark, base).persist()
    assert out.count() == texts(spark, base).count() == out.select("record_id").distinct().count()
    bad = out.where((F.col(p) < 0) | (F.col(p) > 1) | (F.col(pred) != (F.col(p) >= 0.5).cast("int")))
    assert bad.count() == 0 and 0 < out.where("held_out").count() < out.count() / 3
    found = _metrics(spark, job.__name__, base)
    # The second term allows for chance where few records are held out.
    assert found["held_out_auc"] >= 0.9 - 0.6 / found["rarer_class"] ** 0.5


def test_language_held_out_accuracy(spark):
    base = sf_dir("sf0.01")
    out = classifiers.language_classifier(spark, base)
    assert set(r["lang_pred"] for r in out.select("lang_pred").distinct().collect()) <= set(classifiers.LANGUAGES)
    assert out.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0
    assert _metrics(spark, "language_classifier", base)["held_out_accuracy"] >= 0.85


def test_features_are_made_in_one_pass_over_the_texts(spark):
    docs = spark.createDataFrame([(1, "Abca\nbcab"), (2, "xy"), (3, "")], "record_id long, text string")
    rows = {r["record_id"]: r for r in classifiers.with_features(docs).collect()}
    # Training and scoring read these columns again and again, and the text no more.
    assert set(rows[1].asDict()) == {"record_id", "_signals", "_wtf", "_trigrams"}
    assert [len(rows[i]["_trigrams"]) for i in (1, 2, 3)] == [3, 0, 0]  # abc, bca and cab
    assert [sum(rows[i]["_wtf"].values) for i in (1, 2, 3)] == [2, 1, 0]


def test_regression_is_fitted_without_names_of_features(spark):
    class Regression:
        def fit(self, rows):
            self.rows = rows
            return self

    docs = spark.createDataFrame([(1, "ab ab", 0.0), (2, "ab cd", 1.0)], "record_id long, text string, label double")
    model = classifiers._fit(classifiers._feature_stages(), Regression(), classifiers.with_features(docs))
    # Each name would travel with every step of the training.
    assert model.stages[-1].rows.schema["features"].metadata == {}
    assert model.stages[-1].rows.count() == 2
