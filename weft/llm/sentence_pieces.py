"""SentencePiece encoding and decoding, with giant texts encoded by many tasks at once.

A text longer than a chunk is cut into chunks. A token may lie across a cut, so each cut has a few
states: the positions where that token could start. For a chunk, a transfer matrix holds a path for
each pair of a state at its start and a state at its end: the tokens in between, of which only the
first and last matter to its neighbours. Matrices are multiplied in the max-plus algebra, where a
path through two chunks weighs the sum of its parts and of their junction, and the heaviest path
wins. As this product is associative, neighbours can be combined in any grouping. The winner names
one state for each cut, and then every chunk is encoded between its two states by itself.

The weights suit byte-pair models, which merge by rank: a junction weighs 0 if the two tokens beside
it stay apart when encoded together, else minus infinity. A row of tokens in which all neighbours
stay apart is exactly what the model gives for the whole text: the first merge across a boundary
would also have joined the two neighbours alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from weft.llm.batches import in_small_batches
from weft.llm.model_files import share_file
from weft.session import cut_lineage

CHUNK_CHARS = 1 << 16
# Texts whose tokens a task holds as Python numbers, which take ten times the room of the text.
TEXTS_AT_ONCE = 200
SPACE = "▁"
# A serialized setting that, appended to a model, stops it from putting a blank before each text.
NO_PREFIX = b"\x1a\x02\x18\x00"
IMPOSSIBLE = float("-inf")


class Path(NamedTuple):
    """An entry of a transfer matrix: its weight, outermost tokens and the states at cuts inside."""

    weight: float
    first: str
    last: str
    cuts: tuple[int, ...] = ()


Matrix = dict[tuple[int, int], Path]


class Codec:
    """A byte-pair SentencePiece model that encodes any part of a text as it stands."""

    def __init__(self, model: bytes):
        self.whole = SentencePieceProcessor(model_proto=model)
        self.parts = SentencePieceProcessor(model_proto=model + NO_PREFIX)
        ids = range(self.whole.vocab_size())
        self.pieces = frozenset(self.whole.id_to_piece(i) for i in ids if not (
            self.whole.is_control(i) or self.whole.is_unknown(i) or self.whole.is_byte(i)))
        self.longest = max(map(len, self.pieces))
        if self.whole.normalize("ﬁ  x") != "▁ﬁ▁▁x" or any(self.whole.get_score(i) % 1 for i in ids):
            raise ValueError("only byte-pair models that leave the characters of a text as they are")

    def states(self, text: str, cut: int) -> list[int]:
        """Positions at or before ``cut`` where the token over the character after it can start."""
        if cut in (0, len(text)):
            return [cut]
        return [cut] + [start for start in range(max(0, cut - self.longest + 1), cut)
                        if any(text[start:end] in self.pieces for end in range(cut + 1, start + self.longest + 1))]

    def chunks(self, text: str, size: int) -> Iterator[tuple[str, list[int], list[int]]]:
        """Parts of ``text``, which starts with a blank, with their states at both ends.

        Cuts are at the last start of a word within ``size``, which leaves a single state, or
        anywhere if there is none. The states are positions within the part.
        """
        text, cut, starts = text.replace(" ", SPACE), 0, [0]
        while cut < len(text):
            end = min(cut + size, len(text))
            word = text.rfind(SPACE, cut + self.longest, end)
            if end < len(text) and word > 0 and text[word - 1] != SPACE:
                end = word
            ends, base = self.states(text, end), min(starts)
            yield text[base:end], [s - base for s in starts], [e - base for e in ends]
            cut, starts = end, ends

    def transfer(self, part: str, starts: list[int], ends: list[int]) -> Matrix:
        """The transfer matrix of a part; its keys are indexes of states."""
        out = {}
        for i, start in enumerate(starts):
            for j, end in enumerate(ends):
                if start < end:
                    inner = part[start:end]
                    pieces = self.parts.encode(inner, out_type=str)
                    # A character without a piece is written as bytes; it stands for itself here.
                    out[i, j] = Path(0.0, pieces[0] if pieces[0] in self.pieces else inner[0],
                                     pieces[-1] if pieces[-1] in self.pieces else inner[-1])
        return out

    @lru_cache(100_000)
    def junction(self, left: str, right: str) -> float:
        """0 if two tokens stay apart when encoded together, else minus infinity."""
        apart = self.parts.encode(left) + self.parts.encode(right)
        return 0.0 if self.parts.encode(left + right) == apart else IMPOSSIBLE

    def multiply(self, a: Matrix, b: Matrix) -> Matrix:
        """Max-plus product of the matrices of two neighbouring stretches of text."""
        out: Matrix = {}
        for (i, j), left in a.items():
            for (also_j, k), right in b.items():
                if j == also_j:
                    weight = left.weight + self.junction(left.last, right.first) + right.weight
                    if weight > out.get((i, k), Path(IMPOSSIBLE, "", "")).weight:
                        out[i, k] = Path(weight, left.first, right.last, (*left.cuts, j, *right.cuts))
        return out

    def cut_states(self, matrices: list[Matrix]) -> list[int]:
        """The state at every cut of a text, ends included, from the matrices of its chunks."""
        while len(matrices) > 1:
            pairs = [matrices[i:i + 2] for i in range(0, len(matrices), 2)]
            matrices = [self.multiply(*p) if len(p) == 2 else p[0] for p in pairs]
        return [0, *matrices[0][0, 0].cuts, 0]


@lru_cache(1)
def _codec(model: bytes) -> Codec:
    return Codec(model)


CHUNK_DDL = "text_key string, n int, part string, starts array<int>, ends array<int>"


def _encode_giants(docs: DataFrame, shared, id_ddl: str, chunk_chars: int) -> DataFrame:
    """``id, tokens`` for texts of more than one chunk; each chunk is a row of its own."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for id_, text in zip(batch["id"], batch["text"]):
                key = uuid4().hex
                for n, (part, starts, ends) in enumerate(codec.chunks(SPACE + text.as_py(), chunk_chars)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([id_.as_py()], batch["id"].type), pa.array([key]), pa.array([n], pa.int32()),
                         pa.array([part]), pa.array([starts], pa.list_(pa.int32())), pa.array([ends], pa.list_(pa.int32()))],
                        ["id", "text_key", "n", "part", "starts", "ends"])

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for row in batch.to_pylist():
                matrix = codec.transfer(row["part"], row["starts"], row["ends"])
                yield pa.RecordBatch.from_pydict({
                    "text_key": [row["text_key"]] * len(matrix), "n": pa.array([row["n"]] * len(matrix), pa.int32()),
                    "i": pa.array([i for i, _ in matrix], pa.int32()), "j": pa.array([j for _, j in matrix], pa.int32()),
                    "first": [p.first for p in matrix.values()], "last": [p.last for p in matrix.values()]})

    def combine(table: pa.Table) -> pa.Table:
        matrices: dict[int, Matrix] = {}
        for r in table.to_pylist():
            matrices.setdefault(r["n"], {})[r["i"], r["j"]] = Path(0.0, r["first"], r["last"])
        states = _codec(shared.value).cut_states([matrices[n] for n in sorted(matrices)])
        return pa.table({"text_key": [table["text_key"][0].as_py()] * len(matrices),
                         "n": pa.array(range(len(matrices)), pa.int32()),
                         "i": pa.array(states[:-1], pa.int32()), "j": pa.array(states[1:], pa.int32())})

    def backtrace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            tokens = [codec.parts.encode(r["part"][r["starts"][r["i"]]:r["ends"][r["j"]]]) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["text_key"], batch["n"],
                                              pa.array(tokens, pa.list_(pa.int32()))], ["id", "text_key", "n", "tokens"])

    # Stored once, as the keys are random.
    chunks = cut_lineage(docs.mapInArrow(cut, f"{id_ddl}, {CHUNK_DDL}").repartition("text_key", "n"))
    # All entries of a text meet in one task: a few for each chunk, and a text has under 2 GB.
    states = (chunks.mapInArrow(transfer, "text_key string, n int, i int, j int, first string, last string")
              .groupBy("text_key").applyInArrow(combine, "text_key string, n int, i int, j int"))
    encoded = chunks.join(states, ["text_key", "n"]).mapInArrow(
        backtrace, f"{id_ddl}, text_key string, n int, tokens array<int>")
    ordered = F.array_sort(F.collect_list(F.struct("n", "tokens")))
    return (encoded.groupBy("text_key").agg(F.first("id").alias("id"), ordered.alias("parts"))
            .select("id", F.flatten("parts.tokens").alias("tokens")))


def encode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
           chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``id, tokens`` for every row: the ids that the model gives for the whole text.

    Null and empty texts have no tokens. No begin or end tokens are added, and strings of control
    tokens inside a text are ordinary text. Repeated rows and null ids stay.
    """
    docs = in_small_batches(docs).select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_ddl = f"id {docs.schema['id'].dataType.simpleString()}"
    shared = share_file(docs.sparkSession, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                few = batch.slice(start, TEXTS_AT_ONCE)
                tokens = codec.whole.encode(few["text"].to_pylist(), num_threads=1)
                yield pa.RecordBatch.from_arrays([few["id"], pa.array(tokens, pa.list_(pa.int32()))], ["id", "tokens"])

    giant = F.length("text") > chunk_chars
    return (docs.where(~giant).mapInArrow(run, f"{id_ddl}, tokens array<int>")
            .unionByName(_encode_giants(docs.where(giant), shared, id_ddl, chunk_chars)))


def decode(tokens: DataFrame, model_path: str) -> DataFrame:
    """Adds ``text``, decoded from the column ``tokens``; null tokens give a null text.

    The text is the encoded one, except that a literal ``▁`` comes back as a blank.
    """
    shared = share_file(tokens.sparkSession, model_path)

    @F.pandas_udf("string")
    def run(ids):
        codec = _codec(shared.value)
        return ids.map(lambda x: None if x is None else codec.whole.decode(x.tolist()))

    return tokens.withColumn("text", run("tokens"))
