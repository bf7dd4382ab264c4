import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tests.oracle import assert_same, duck_rows
from weft.plans import corpus, ratings, records

SQL_CASES = [
    (records.record_snapshot_merge, records.RECORD_SNAPSHOT_MERGE_SQL),
    (records.record_history, records.RECORD_HISTORY_SQL),
    (records.lang_hint_normalize, records.LANG_HINT_NORMALIZE_SQL),
    (records.deletion_propagation, records.DELETION_PROPAGATION_SQL),
    (corpus.text_normalize, corpus.TEXT_NORMALIZE_SQL),
    (corpus.word_counts, corpus.WORD_COUNTS_SQL),
    (corpus.corpus_stats, corpus.CORPUS_STATS_SQL),
    (corpus.exact_dedup_records, corpus.EXACT_DEDUP_RECORDS_SQL),
    (corpus.quality_scores, corpus.QUALITY_SCORES_SQL),
    (corpus.eval_decontamination, corpus.EVAL_DECONTAMINATION_SQL),
    (corpus.contamination_report, corpus.CONTAMINATION_REPORT_SQL),
    (ratings.label_consensus, ratings.LABEL_CONSENSUS_SQL),
    (ratings.rater_agreement, ratings.RATER_AGREEMENT_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, job, sql, data):
    assert_same(job(spark, sf_dir(data)), sf_dir(data), sql)
