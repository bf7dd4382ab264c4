import random
from itertools import product

import pytest

from weft.llm import conversation_repair as repair
from weft.llm.conversation_repair import Costs

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(symbols, costs):
    """Tries every edit of every turn, with up to two turns inserted before each and after the last."""
    best = None
    for edits in product(*[["D", "K", "R"]] * len(symbols)):
        for inserts in product(range(3), repeat=len(symbols) + 1):
            cost, roles, audit = costs.insert * sum(inserts), "", ""
            for symbol, edit, n in zip(symbols + " ", (*edits, ""), inserts):
                for _ in range(n):
                    roles += "a" if roles.endswith("u") else "u"
                audit += "I" * n + edit
                if edit == "D":
                    cost += costs.delete
                elif edit:
                    cost += costs.truncated * symbol.isupper() + 1000 * symbol.isdigit() + costs.rerole * (edit == "R")
                    roles += symbol.lower() if edit == "K" else "a" if roles.endswith("u") else "u"
            pairs = roles.removeprefix("s")
            if pairs == "ua" * (len(pairs) // 2) and (pairs or not roles):
                best = min(best or (cost, audit), (cost, audit))
    return best


@pytest.mark.parametrize("costs", [Costs(), Costs(rerole=3, delete=4, insert=1, truncated=2), Costs(2, 2, 2, 0)])
def test_cheapest_of_all_edits_also_in_blocks(costs):
    rng = random.Random(5)
    for _ in range(60):
        symbols = "".join(rng.choices("suaoSUA03", k=rng.randrange(5)))
        cut = rng.randrange(len(symbols) + 1)
        for parts in ([symbols], [symbols[:cut], symbols[cut:]]):
            found = repair.join_blocks([repair.block_paths(p, costs) for p in parts], costs)
            assert (found["cost"], found["audit"]) == cheapest(symbols, costs), (symbols, parts)


def test_repaired_turns(spark):
    # Made-up turns with a fault of every kind.
    turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 2, "user", " \n"), (1, 5, "user", "Hello!"),
             (2, None, "assistant", "Who?"), (2, 7, "assistant", "You."), (3, 0, None, None), (None, 0, "user", "cut of"), (None, 1, "assistant", "Yes.")]
    df = spark.createDataFrame(turns, SCHEMA)
    repairs = repair.plan_repairs(df)
    assert {tuple(r) for r in repairs.collect()} == {
        (1, 2, 1, 1, 0, 3, 5, "KKDDR"), (2, 0, 0, 0, 0, 1, 1, "RK"), (3, 0, 1, 0, 0, 0, 2, "D"), (None, 0, 0, 0, 1, 0, 4, "DD")}
    assert sorted(tuple(r) for r in repair.repaired_turns(df, repairs).collect()) == [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (2, 0, "user", "Who?"), (2, 1, "assistant", "You.")]


def test_inserted_turns_are_empty(spark):
    df = spark.createDataFrame([(1, 0, "user", "One."), (1, 1, "user", "Two.")], SCHEMA)
    repairs = repair.plan_repairs(df, Costs(rerole=9, delete=9, insert=1))
    assert [tuple(r)[2:] for r in repair.repaired_turns(df, repairs).orderBy("place").collect()] == [
        ("user", "One."), ("assistant", ""), ("user", "Two."), ("assistant", "")]


def test_long_conversation_and_empty_table(spark):
    n = 2 * repair.BLOCK + 501
    df = spark.range(n).selectExpr("7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat(id, '.') AS text")
    repairs = repair.plan_repairs(df)
    assert tuple(repairs.first()) == (7, 0, 0, 0, 0, 0, 2, "K" * (n - 1) + "D")
    kept = repair.repaired_turns(df, repairs)
    assert kept.count() == n - 1 and repair.transcript_digests(kept).count() == 1
    assert repair.plan_repairs(df.limit(0)).count() == 0
