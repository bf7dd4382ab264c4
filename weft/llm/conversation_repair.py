"""Repair of conversations: the cheapest edits after which roles alternate and no turn is blank, repeated or cut off.

A conversation may start with a system turn; user and assistant turns follow in pairs. An edit keeps
a turn (K), gives it the other role (R), deletes it (D) or inserts an empty one (I). Among equally
cheap repairs, the one whose letters come first in ASCII order is taken.

Edits are chosen by shortest paths whose weights are single integers: the cost in the high digits,
below it three digits for each turn, which hold its letters and zeros at their end. The smallest sum
is then the cheapest path and, among those, the first by letters. Long conversations are cut into
blocks. Each block gives the best path between every two roles at its edges, in a task of its own;
joining blocks needs only these.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.llm.batches import in_small_batches
from weft.operators.rows import number_rows

WHITE = " \t\n\x0b\f\r"
BLOCK = 1024
# Digits are octal; a turn has up to three letters, as two inserts may follow the last one.
LETTERS = "\0DIKR"
TURN_BITS = 9
# Role of the last turn so far; the conversation may end at those in ENDS.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
# Where a turn leads: its class of role ("s", "u", "a" or "o" for others) is only possible after these.
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "o": {}}
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
PATHS = T.ArrayType(T.StructType().add("start", "integer").add("end", "integer").add("cost", "long").add("edits", "string"))


class Costs(NamedTuple):
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def number_of(letters: str) -> int:
    """Letters of one turn as digits, with zeros at the end."""
    return sum(LETTERS.index(c) << 3 * (2 - i) for i, c in enumerate(letters))


def letters_of(number: int, turns: int) -> str:
    digits = f"{number:0{3 * turns}o}" if turns else ""
    return "".join(LETTERS[int(d)] for d in digits if d != "0")


def turn_edits(symbol: str, costs: Costs) -> Iterator[tuple[int, int, int, int]]:
    """Edits of one turn: role before, role after, cost, letters as digits.

    ``symbol`` is the turn's class of role, in upper case if the turn is cut off, or a digit if it must go.
    """
    for before in range(4):
        for inserted, state in (("", before), ("I", NEXT[before])):
            paid = costs.insert * len(inserted)
            yield before, state, paid + costs.delete, number_of(inserted + "D")
            if symbol.isdigit():
                continue
            paid += costs.truncated * symbol.isupper()
            if state in FOLLOWS[symbol.lower()]:
                yield before, FOLLOWS[symbol.lower()][state], paid, number_of(inserted + "K")
            yield before, NEXT[state], paid + costs.rerole, number_of(inserted + "R")


@lru_cache(maxsize=10_000)
def block_paths(symbols: str, costs: Costs) -> list[dict[str, int | str]]:
    """The best path through a block between every two roles at its edges."""
    edits = {s: list(turn_edits(s, costs)) for s in set(symbols)}
    bits = TURN_BITS * len(symbols)
    paths = []
    for start in range(4):
        best = {start: 0}
        for at, symbol in enumerate(symbols, 1):
            reached: dict[int, int] = {}
            for before, after, cost, letters in edits[symbol]:
                if before in best:
                    weight = best[before] + (cost << bits) + (letters << bits - TURN_BITS * at)
                    if after not in reached or weight < reached[after]:
                        reached[after] = weight
            best = reached
        paths += [{"start": start, "end": end, "cost": weight >> bits, "edits": letters_of(weight & (1 << bits) - 1, len(symbols))}
                  for end, weight in best.items()]
    return paths


def join_blocks(blocks: list[list[dict]], costs: Costs) -> dict[str, int | str]:
    """The best path through all blocks, chosen from the last to the first."""
    ahead = {role: (costs.insert * len(end), end, None) for role, end in ENDS.items()}
    chosen = [ahead]
    for paths in reversed(blocks):
        ahead = {}
        for p in paths:
            option = (p["cost"] + chosen[-1][p["end"]][0], p["edits"], p["end"])
            ahead[p["start"]] = min(option, ahead.get(p["start"], option))
        chosen.append(ahead)
    role, edits = START, []
    for choice in reversed(chosen):
        edits.append(choice[role][1])
        role = choice[role][2]
    return {"cost": chosen[-1][START][0], "audit": "".join(edits)}


def edge_faults(turns: DataFrame) -> dict[str, Column]:
    """Whether a turn has nothing but white space, and whether it doesn't end in ``.``, ``!`` or ``?``."""
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE))
    return {"blank": text == "", "truncated": (text != "") & ~F.substring(text, -1, 1).isin(".", "!", "?")}


def plan_repairs(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id, turn, role, text``) with its faults and cheapest repair.

    Turns count in the order of ``turn``, nulls first, then of role and text. ``gaps`` is how many turn
    numbers are missing between the first and the last. Each turn counts for its first fault of
    ``blank``, ``duplicate`` (same role and text as an earlier turn) and ``truncated``; the first two
    must go. ``illegal`` is the number of neighbours whose roles don't alternate. ``cost`` and
    ``audit`` are the repair's. Null roles and texts count as empty.
    """
    role = F.coalesce("role", F.lit(""))
    # Equal turns are counted before they are shuffled.
    distinct = (turns.select("conv_id", "turn", role.alias("role"), F.md5(F.coalesce("text", F.lit(""))).alias("text_key"),
                             *(c.alias(name) for name, c in edge_faults(turns).items()))
                .groupBy("conv_id", "turn", "role", "text_key", "blank", "truncated").agg(F.count("*").alias("copies")))
    numbered = number_rows(distinct, ["conv_id"], ["turn", "role", "text_key"]).withColumn("conv", F.struct("conv_id"))
    first = numbered.where(~F.col("blank")).groupBy("conv", "role", "text_key").agg(F.min("place").alias("first_place"))
    is_first = F.coalesce(F.col("place") == F.col("first_place"), F.lit(False))
    known = (numbered.join(first, ["conv", "role", "text_key"], "left").withColumn("is_first", is_first)
             .withColumn("kind", F.when(F.col("role").startswith("s"), 0).when(F.col("role").startswith("u"), 1)
                         .when(F.col("role").startswith("a"), 2).otherwise(3)))
    gone = F.col("kind").cast("string")
    usable = F.substring(F.when(F.col("truncated"), "SUAO").otherwise("suao"), F.col("kind") + 1, F.lit(1))
    symbols = F.when(F.col("is_first"), F.concat(usable, F.repeat(gone, F.col("copies").cast("int") - 1))) \
        .otherwise(F.repeat(gone, F.col("copies").cast("int")))
    listed = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", symbols.alias("s")))), lambda r: r["s"]), "")
    repeats = F.when(~F.col("blank"), F.col("copies") - F.col("is_first").cast("int"))
    blocks = (known.groupBy("conv", F.floor(F.col("place") / BLOCK).alias("block"))
              .agg(listed.alias("symbols"), F.sum(F.when(F.col("blank"), F.col("copies"))).alias("blank"), F.sum(repeats).alias("duplicate"),
                   F.count_if(F.col("is_first") & F.col("truncated")).alias("truncated"),
                   F.min("turn").alias("first_turn"), F.max("turn").alias("last_turn")))
    in_small_batches(turns)
    paths = F.pandas_udf(lambda s: s.map(lambda text: block_paths(text, costs)), PATHS)
    best = F.pandas_udf(lambda s: pd.DataFrame([join_blocks(b, costs) for b in s], columns=["cost", "audit"]), "cost long, audit string")
    roles = F.translate("symbols", "suaoSUAO0123", "suaosuaosuao")
    whole = (blocks.select("*", roles.alias("roles"), paths("symbols").alias("paths")).groupBy("conv")
             .agg(F.sort_array(F.collect_list(F.struct("block", "roles", "paths"))).alias("blocks"),
                  *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("blank", "duplicate", "truncated")),
                  F.min("first_turn").alias("first_turn"), F.max("last_turn").alias("last_turn")))
    n_turns = distinct.select(F.struct("conv_id").alias("conv"), "turn").distinct().groupBy("conv").agg(F.count("turn").alias("n_turns"))
    all_roles = F.array_join("blocks.roles", "")
    # Pairs overlap, so those that alternate are counted by what stands before each role.
    fitting = F.regexp_count(all_roles, F.lit("(?<=[sa])u|(?<=u)a"))
    gaps = F.coalesce(F.col("last_turn") - F.col("first_turn") + 1 - F.col("n_turns"), F.lit(0))
    return (whole.join(n_turns, "conv").withColumn("repair", best("blocks.paths"))
            .select("conv.conv_id", gaps.alias("gaps"), "blank", "duplicate", "truncated",
                    (F.length(all_roles) - 1 - fitting).cast("long").alias("illegal"), "repair.cost", "repair.audit"))


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns that stay or are inserted, with their roles: ``conv_id, place, role, text``.

    ``repairs`` are those planned for ``turns``. Each conversation comes in one piece and in order, for
    readers that go through the rows of a partition; its texts pass a task one batch at a time.
    """
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.select("conv_id", F.lit(True).alias("is_turn"), "turn", role, F.md5(text).alias("text_key"), text)
    plans = repairs.select("conv_id", F.lit(False).alias("is_turn"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                           F.lit("").alias("text_key"), F.col("audit").alias("text"))
    ordered = (in_small_batches(rows).unionByName(plans).repartition("conv_id")
               .sortWithinPartitions("conv_id", "is_turn", "turn", "role", "text_key"))
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "is_turn", "role", "text").mapInArrow(apply_edits, f"conv_id {conv_type}, place long, role string, text string")


def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each plan, a row that isn't a turn and has the letters as its text, to the turns below it."""
    names = {USER: "user", ASSISTANT: "assistant"}
    conv, edits, at, state, place = None, "", 0, START, 0
    kept: list[tuple] = []

    def keep(role: str, text: str) -> None:
        nonlocal place
        kept.append((conv, place, role, text))
        place += 1

    def insert() -> None:
        nonlocal at, state
        while edits[at:at + 1] == "I":
            at, state = at + 1, NEXT[state]
            keep(names[state], "")

    for batch in batches:
        for next_conv, is_turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            insert()
            if not is_turn:
                conv, edits, at, state, place = next_conv, text, 0, START, 0
                continue
            edit, at = edits[at], at + 1
            if edit == "K":
                state = FOLLOWS[role[0]][state]
                keep(role, text)
            elif edit == "R":
                state = NEXT[state]
                keep(names[state], text)
        yield to_batch(kept, batch.schema.field(0).type)
        kept.clear()
    insert()
    if kept:
        yield to_batch(kept, batch.schema.field(0).type)


def to_batch(rows: list[tuple], conv_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    types = (conv_type, pa.int64(), pa.string(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "place", "role", "text"])


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation of ``repaired_turns``, written as lines ``role:text``; none for those without turns."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, running = None, None
        for batch in batches:
            done = []
            for next_conv, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    done += [(conv, running.hexdigest())] if running else []
                    conv, running = next_conv, sha256()
                running.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
            conv_type = batch.schema.field(0).type
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], conv_type), pa.array([d for _, d in done], pa.string())], ["conv_id", "digest"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([conv], conv_type), pa.array([running.hexdigest()])], ["conv_id", "digest"])

    return repaired.mapInArrow(digest, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, digest string")
