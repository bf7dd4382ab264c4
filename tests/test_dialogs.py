import pytest

from tests.conftest import sf_dir
from tests.oracle import assert_same
from weft.plans import dialogs

SQL_CASES = [
    (dialogs.dialog_assembly, dialogs.DIALOG_ASSEMBLY_SQL),
    (dialogs.dialog_response_latency, dialogs.DIALOG_RESPONSE_LATENCY_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, job, sql, data):
    assert_same(job(spark, sf_dir(data)), sf_dir(data), sql)


def test_jsonl_export_round_trip(spark, scratch):
    base = sf_dir("odd")
    out = f"{scratch}/transcripts"
    n_first = dialogs.dialog_jsonl_export(spark, base, out).count()
    again = dialogs.dialog_jsonl_export(spark, base, out)
    want = dialogs.dialog_assembly(spark, base)
    assert again.count() == want.count() == n_first
    assert sorted(again.collect()) == sorted(want.collect())


def test_role_order_flags(spark):
    rows = [
        (1, 0, "system", "s", "2024-01-01 00:00:00", "web"),
        (1, 1, " User", "hi", "2024-01-01 00:00:01", "web"),
        (1, 2, "assistant", "a", "2024-01-01 00:00:02", "web"),
        (2, 0, "user", "x", "2024-01-01 00:00:00", "app"),
        (2, 1, "user", "y", "2024-01-01 00:00:05", "app"),
        (2, 3, "system", "z", "2024-01-01 00:00:09", "app"),
        (3, 0, "user", "old", "2024-01-01 00:00:00", "api"),
        (3, 0, "user", "new", "2024-01-01 00:00:04", "api"),
        (3, None, "user", "lost", "2024-01-01 00:00:04", "api"),
    ]
    df = spark.createDataFrame(rows, "dialog_id long, turn_no int, role string, text string, sent_at string, "
                                     "channel string").selectExpr("dialog_id", "turn_no", "role", "text",
                                                                  "CAST(sent_at AS TIMESTAMP) AS sent_at", "channel")
    got = {r["dialog_id"]: r for r in dialogs.assemble(dialogs.kept_turns(df)).collect()}
    assert not got[1]["bad_role_order"] and not got[1]["missing_turns"]
    assert [t["role"] for t in got[1]["turns"]] == ["system", "user", "assistant"]
    assert got[2]["bad_role_order"] and got[2]["missing_turns"]
    assert got[3]["n_turns"] == 1 and got[3]["turns"][0]["text"] == "new"
