"""SimHash near-duplicates: fingerprints of word shingles, linked where few bits differ.

Comparing all pairs is out of the question, so fingerprints meet through keys made with the
binary Golay code. That code splits all 23-bit words into balls of radius 3 around 4,096
codewords. A 23-bit segment is decoded to its nearest codeword and, from the rim of a ball,
to the five codewords one step further. Segments that differ in two bits or fewer then share
at least one of these codewords.

A 64-bit fingerprint has two such segments, A and B, and 18 remaining bits, C. Three differing
bits fall on them in one of these ways, each with a key of 30 bits or more:

====================================  =========================================
differing bits                        key
====================================  =========================================
C equal, A differs in 0 to 2          C and a codeword near A
only A differs                        B and C
A equal, B differs in 0 to 2          A and a codeword near B
B equal, A differs in 0 to 2          B and a codeword near A
one in each of A, B and C             half of C, the codeword nearest to A and one
                                      near B, or the other way round
====================================  =========================================

Fingerprints that share a key are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.llm.batches import in_small_batches
from weft.llm.shingles import ascii_words, shingle_hashes
from weft.operators.graph import connected_components
from weft.session import bounded_broadcast, cut_lineage

MAX_DISTANCE = 3
# Fingerprints of one key compared in one task; larger groups are compared block by block.
GROUP_BLOCK = 4096
# The generator polynomial of the binary Golay code of length 23.
GOLAY_GENERATOR = 0b110001110101


def _remainders() -> np.ndarray:
    """For each value of the upper 12 bits of a word, its remainder by the generator."""
    out = np.arange(4096, dtype=np.int64) << 11
    for bit in range(22, 10, -1):
        out = np.where(out >> bit & 1, out ^ (GOLAY_GENERATOR << (bit - 11)), out)
    return out


REMAINDER = _remainders()


def _syndrome(words: np.ndarray) -> np.ndarray:
    return REMAINDER[words >> 11] ^ (words & 0x7FF)


def _error_patterns() -> np.ndarray:
    """For each syndrome, the error pattern of weight 0 to 3, then those of weight 4 (else -1)."""
    table = np.full((2048, 6), -1, np.int64)
    used = np.zeros(2048, np.int64)
    for weight in range(5):
        for bits in combinations(range(23), weight):
            pattern = sum(1 << b for b in bits)
            s = int(_syndrome(np.array([pattern]))[0])
            table[s, used[s]] = pattern
            used[s] += 1
    return table


PATTERNS = _error_patterns()


def near_codewords(segments: np.ndarray) -> np.ndarray:
    """Indices of the codewords near each 23-bit segment, the nearest first, padded with -1."""
    errors = PATTERNS[_syndrome(segments)]
    return np.where(errors < 0, -1, (segments[:, None] ^ errors) >> 11)


def candidate_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Keys of each 64-bit fingerprint, one row each, padded with -1.

    Two fingerprints that differ in three bits or fewer share at least one key.
    """
    f = fingerprints.astype(np.uint64)
    a = (f & np.uint64(0x7FFFFF)).astype(np.int64)
    b = (f >> np.uint64(23) & np.uint64(0x7FFFFF)).astype(np.int64)
    c = (f >> np.uint64(46)).astype(np.int64)
    near_a, near_b = near_codewords(a), near_codewords(b)

    def key(kind: int, fixed: np.ndarray, near: np.ndarray) -> np.ndarray:
        return np.where(near < 0, -1, kind << 56 | fixed[:, None] << 12 | near)

    keys = [key(0, c, near_a), (1 << 56 | b << 18 | c)[:, None], key(2, a, near_b), key(3, b, near_a)]
    for kind, half in ((4, c >> 9), (5, c & 0x1FF)):
        keys.append(key(kind, half << 12 | near_a[:, 0], near_b))
        other = np.where(near_a < 0, -1, kind << 56 | half[:, None] << 24 | near_a << 12 | near_b[:, :1])
        keys.append(other[:, 1:])  # the nearest of both is in the line above
    return np.concatenate(keys, axis=1)


def simhash(text: str | None, shingle_words: int) -> int:
    """Fingerprint whose bits are set in over half the shingle hashes; zero without words."""
    ones, total = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(ascii_words(text), shingle_words):
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``id, text_hash, fingerprint`` for every row; hash and fingerprint are signed 64-bit integers."""
    docs = in_small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t.as_py(), shingle_words) for t in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["text_hash"], pa.array(prints)],
                                             ["id", "text_hash", "fingerprint"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, text_hash long, fingerprint long")


def forest(prints: np.ndarray, max_distance: int = MAX_DISTANCE) -> list[tuple[int, int]]:
    """Links of at most ``max_distance`` bits that connect ``prints`` exactly as all such links would.

    Searches outwards from one fingerprint after another; each is linked once, when first
    reached, so a group of n has fewer than n links however alike its members are.
    """
    left, links = np.unique(np.asarray(prints, np.int64)).view(np.uint64), []
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            here = front.pop()
            close = np.bitwise_count(left ^ here) <= max_distance
            found = left[close]
            links += [(int(here.view(np.int64)), int(x)) for x in found.view(np.int64)]
            front.extend(found)
            left = left[~close]
    return links


@F.pandas_udf(T.ArrayType(T.LongType()))
def _keys(prints: pd.Series) -> pd.Series:
    return pd.Series([row[row >= 0] for row in candidate_keys(prints.to_numpy(np.int64).view(np.uint64))])


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("src", T.LongType()), T.StructField("dst", T.LongType())])))
def _links(groups: pd.Series) -> pd.Series:
    return pd.Series([[{"src": a, "dst": b} for a, b in forest(g)] for g in groups])


def links(prints: DataFrame) -> DataFrame:
    """``src, dst`` links that connect the distinct values of ``fingerprint`` by near ones.

    Keys shared by more than ``GROUP_BLOCK`` fingerprints are split: every pair of blocks
    meets in one task, so no group has to fit into a single one.
    """
    # Fingerprints are small but have dozens of keys each, so they aren't left in a few large partitions.
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = prints.select("fingerprint").distinct().repartition(parts, "fingerprint")
    keyed = spread.select("fingerprint", F.explode(_keys("fingerprint")).alias("key"))
    hot = keyed.groupBy("key").count().where(F.col("count") > GROUP_BLOCK)
    hot = cut_lineage(hot.select("key", F.ceil(F.col("count") / GROUP_BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    # Counts stay per key even where nothing is split: then every fingerprint has block 0.
    meets = F.when(F.col("blocks").isNull(), F.array(F.lit("0"))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                    lambda other: F.concat_ws("-", F.least(other, block), F.greatest(other, block))))
    groups = (keyed.join(bounded_broadcast(hot, 100_000), "key", "left")
              .select("key", "fingerprint", F.explode(meets).alias("blocks"))
              .groupBy("key", "blocks").agg(F.collect_list("fingerprint").alias("group"))
              .where(F.size("group") > 1))
    return groups.select(F.explode(_links("group")).alias("link")).select("link.*")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3) -> DataFrame:
    """``id, text_hash, fingerprint, component, group_id`` for every row of ``docs``.

    A group holds all documents reachable through fingerprints that differ in three bits or
    fewer; ``component`` is its smallest fingerprint and ``group_id`` its smallest id. Rows whose
    text is null, empty or blank have fingerprint zero and are linked like any other. Repeated
    rows stay; null ids count for links but never name a group (a group of null ids only has a
    null ``group_id``). An empty table gives an empty result.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    near = connected_components(links(prints)).select(F.col("node").alias("fingerprint"), "component")
    first = first.join(near, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = first.groupBy("component").agg(F.min("first_id").alias("group_id"))
    return prints.join(first.join(named, "component").select("fingerprint", "component", "group_id"), "fingerprint")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shingle_words: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, with all its columns.

    The row with the smallest id stays; among equal ids, that with the smallest text hash. Rows with
    a null id stay only where their group has no other. Which of several rows with equal id and text
    stays is open.
    """
    rows = cut_lineage(near_duplicate_groups(docs, id_col, text_col, shingle_words)
                       .groupBy("component", "id", "text_hash").count())
    best = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash"))
    kept = cut_lineage(rows.groupBy("component").agg(best.alias("k")).select("k.id", "k.text_hash"))

    def matches(keys: DataFrame) -> Column:
        return docs[id_col].eqNullSafe(keys["id"]) & (F.xxhash64(docs[text_col]) == keys["text_hash"])

    def same(a: DataFrame, b: DataFrame) -> Column:
        return a["id"].eqNullSafe(b["id"]) & (a["text_hash"] == b["text_hash"])

    gone = rows.join(kept, same(rows, kept), "left_anti")
    repeated = rows.where("count > 1")
    repeated = repeated.join(kept, same(repeated, kept), "left_semi")
    others = bounded_broadcast(cut_lineage(gone.select("id", "text_hash").unionByName(repeated.select("id", "text_hash"))), 1_000_000)
    repeated = bounded_broadcast(cut_lineage(repeated.select("id", "text_hash")), 1_000_000)
    once = docs.join(others, matches(others), "left_anti")
    several = docs.join(repeated, matches(repeated), "left_semi")
    return once.unionByName(several.withColumn("_hash", F.xxhash64(text_col)).dropDuplicates([id_col, "_hash"]).drop("_hash"))
