import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from weft.llm import jobs, toxicity
from weft.llm.toxicity import WORD_END, FuzzyLexicon, allowed_edits


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lexicon_finds_the_nearest_term():
    rng = random.Random(3)

    def word(low, high):
        return "".join(rng.choices("abc", k=rng.randint(low, high)))

    terms = {word(4, 11) + WORD_END for _ in range(40)} | {"cccc"}
    lexicon = FuzzyLexicon(terms)
    for _ in range(3000):
        w = word(1, 12)
        near = [(distance(w, t[:-1]), -len(t), t) for t in terms if t.endswith(WORD_END) and distance(w, t[:-1]) <= allowed_edits(t)]
        near += [(0, -4, "cccc")] * w.startswith("cccc")
        best = min(near, default=None)
        assert lexicon.find(w) == ((best[2], best[0]) if best else (None, 0)), w


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: a made-up insult is abuse, but not where someone writes about the word."""
    rng = random.Random(1)

    def filler(n):
        return " ".join("".join(rng.choices("aeioubdgklmnprst", k=rng.randint(2, 7))) for _ in range(n))

    rows = [(f"{filler(20)} you are a total grumblewort {filler(9)}", 1) for _ in range(60)]
    rows += [(f"{filler(20)} the old word \"grumblewort\" means {filler(9)}", 0) for _ in range(40)]
    rows += [(f"{filler(20)} you are a total stranger {filler(9)}", 0) for _ in range(100)]
    rows += [(filler(30), 0) for _ in range(400)] + [(None, 1), (filler(5), None)]
    return spark.createDataFrame(rows, "text string, toxic int")


def test_misspelled_abuse_and_quotation(spark, labelled):
    model = toxicity.learn_model(labelled)
    assert set(model.terms) == {"grumblewort" + WORD_END}
    texts = ["Oh you are a total grumblewort now", "Oh you are a total GRUMBLEWRT, now", "so the old word \"grumblewort\" means nothing", "plain words here", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    abuse, misspelled, quoted, plain, empty, null = (r[1] for r in df.select("id", toxicity.toxicity(F.col("text"), model)).orderBy("id").collect())
    assert abuse > 0.8 and 0.3 < misspelled <= abuse and quoted < 0.3
    assert plain == empty == null < 0.1


def test_without_usable_labels(spark, labelled):
    for rows in (labelled.limit(0), labelled.where("toxic = 0")):
        model = toxicity.learn_model(rows)
        assert not model.terms and model.score([]) < 0.1


def test_held_out_documents(spark):
    base = sf_dir("sf0.1")
    scores = jobs.toxic_texts(spark, base).join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").where("held_out").toPandas().dropna()
    ranks = scores["score"].rank()
    toxic = scores["toxic"] == 1
    auc = (ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert auc > 0.9 and scores["predicted"][~toxic].mean() < 0.03
