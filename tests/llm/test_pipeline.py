import corpus_pipeline
from tests.conftest import sf_dir

LINE = "the quick brown fox jumps over the lazy dog near the old river bank today"


def test_stages_work_on_odd_rows(spark, scratch):
    # The password is made up for the test.
    rows = [(1, LINE, "en", "a", 1), (2, LINE, "en", "a", 1), (2, LINE, "en", "a", 1), (3, None, None, None, None), (4, "", "en", "a", 0),
            (5, "12 34", "en", "a", 5), (None, "eine ganz andere Zeile ohne Kopie im Netz", "de", "b", 1),
            (6, "my password=abcdef99 is in this line of english text", "en", "b", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(1, "x " * 20)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame(rows, schema)
    for empty in (False, True):
        kept = docs.limit(0) if empty else docs
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, kept, scratch)
            assert kept.columns == docs.columns, name
        tokens = corpus_pipeline.STAGES[-1][1](spark, kept, scratch)
        assert tokens.count() == (0 if empty else 3)
        if not empty:
            assert {r["doc_id"]: r["text"] for r in kept.collect()} == {
                1: LINE, None: rows[6][1], 6: "my [secret] is in this line of english text"}


def test_keeps_texts_when_no_language_is_declared(spark):
    docs = spark.createDataFrame([(1, LINE, None), (2, "ÄÖ", None), (3, "12 34", None), (4, None, None), (5, "", None)],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [(1, LINE, None), (2, "ÄÖ", None)]


def test_whole_pipeline(spark):
    n = spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet").count()
    assert n / 2 < corpus_pipeline.run(spark, sf_dir("sf0.001")).count() < n
