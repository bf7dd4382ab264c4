"""Merkle manifest of a table: one digest for all rows, one for each group, and proofs for single rows.

Digests are hashed in runs of ``FANOUT`` until one is left. Only every ``STORED_EVERY``-th level is
stored. A proof needs the digests between two stored levels too; they are hashed again from the lower
one, subtree by subtree, and dropped once the proofs of the subtree are made.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.llm.batches import in_small_batches
from weft.operators.rows import number_rows
from weft.session import path_exists

FANOUT = 3
STORED_EVERY = 4
# Leaves of a subtree between two stored levels.
WIDTH = FANOUT ** STORED_EVERY
PROOF = T.ArrayType(T.StructType().add("left", "string").add("right", "string"))


def row_digest(*values: str | Column) -> Column:
    """SHA-256 of the values, each written as its size in bytes, a colon and itself, or ``-`` if null."""

    def sized(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(sized, values)), 256)


def fold(digest: str | Column, proof: str | Column) -> Column:
    """The root that a row's digest leads to, hashed with its siblings level by level."""
    digest = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(proof, digest, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def levels(nodes: Sequence[str], height: int) -> Iterator[Sequence[str]]:
    """The levels of a subtree from its leaves up to its root, ``height`` levels above."""
    yield nodes
    for _ in range(height):
        nodes = [sha256("".join(nodes[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(nodes), FANOUT)]
        yield nodes


@F.pandas_udf(T.StringType())
def subtree_root(nodes: pd.Series, height: pd.Series) -> pd.Series:
    return pd.Series([list(levels(n, h))[-1][0] for n, h in zip(nodes, height)], dtype=object)


@F.pandas_udf(T.ArrayType(PROOF))
def subtree_proofs(nodes: pd.Series, height: pd.Series) -> pd.Series:
    """For each leaf of a subtree, the siblings to its left and right on every level below the root."""

    def prove(leaves: Sequence[str], height: int) -> list[list[dict[str, str]]]:
        proofs = [[] for _ in leaves]
        for level, nodes in enumerate(list(levels(leaves, height))[:-1]):
            for leaf, proof in enumerate(proofs):
                at = leaf // FANOUT ** level
                start = at - at % FANOUT
                proof.append({"left": "".join(nodes[start:at]), "right": "".join(nodes[at + 1:start + FANOUT])})
        return proofs

    return pd.Series([prove(n, h) for n, h in zip(nodes, height)], dtype=object)


def subtrees(nodes: DataFrame) -> DataFrame:
    """Nodes of a stored level gathered into the ``WIDTH`` or fewer that lie below one node of the next.

    A tree that has fewer levels left than are stored at once ends at its root.
    """
    height = sum((F.col("total") > FANOUT ** level).cast("int") for level in range(STORED_EVERY))
    inside = F.struct("place", *(c for c in nodes.columns if c not in ("tree", "place", "total")))
    return (nodes.groupBy("tree", F.floor(F.col("place") / WIDTH).alias("above"), "total")
            .agg(F.sort_array(F.collect_list(inside)).alias("inside"))
            .select("tree", "above", "inside", height.alias("height"), F.ceil(F.col("total") / WIDTH).alias("total")))


def store_levels(leaves: DataFrame, folder: str) -> DataFrame:
    """Write the levels of all trees below ``folder``, from ``leaves`` up; returns the roots, ``tree, digest``."""
    spark, level, largest = leaves.sparkSession, 0, None
    in_small_batches(leaves).write.parquet(f"{folder}/0")
    while largest is None or largest > WIDTH ** level:
        nodes = spark.read.parquet(f"{folder}/{level}")
        largest = largest or nodes.agg(F.max("total")).first()[0] or 0
        level += 1
        (subtrees(nodes).select("tree", F.col("above").alias("place"), "total", subtree_root("inside.digest", "height").alias("digest"))
         .write.parquet(f"{folder}/{level}"))
    return spark.read.parquet(f"{folder}/{level}").select("tree", "digest")


def store_manifest(rows: DataFrame, group: str, order: Sequence[str], digest: str, folder: str) -> None:
    """Write the manifest of ``rows`` into the new folder ``folder``.

    Each value of ``group``, null included, has a tree of its rows by ``order``, ties by digest; the
    roots of these, null first, are the leaves of the tree over all. All columns of ``rows`` are kept
    and come back with the proofs. An empty table has no roots and no proofs.
    """
    leaves = rows.select(F.struct(group).alias("tree"), F.struct(*order, digest).alias("by"), F.col(digest).alias("digest"),
                         F.struct("*").alias("row"))
    groups = store_levels(number_rows(leaves, ["tree"], ["by"]).drop("by"), f"{folder}/groups")
    tops = number_rows(groups.withColumnRenamed("tree", "row"), [], ["row"])
    store_levels(tops.withColumn("tree", F.lit(0)), f"{folder}/all")


def leaf_proofs(roots: DataFrame, folder: str) -> DataFrame:
    """Adds ``row, digest, proof`` of all leaves to ``roots``: ``tree``, the ``proof`` of its root, other columns."""
    spark, stored = roots.sparkSession, 1
    while path_exists(spark, f"{folder}/{stored + 1}"):
        stored += 1
    kept = [c for c in roots.columns if c != "proof"]
    nodes = roots.withColumn("place", F.lit(0).cast("long"))
    for level in reversed(range(stored)):
        runs = subtrees(spark.read.parquet(f"{folder}/{level}")).join(nodes.withColumnRenamed("place", "above"), ["tree", "above"])
        below = F.arrays_zip("inside", subtree_proofs("inside.digest", "height").alias("siblings"))
        nodes = (runs.select(*kept, "proof", F.explode(below).alias("leaf"))
                 .select(*kept, "leaf.inside.*", F.concat("leaf.siblings", "proof").alias("proof")))
    return nodes.drop("place")


def read_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of a stored manifest with ``group_root``, ``root`` and ``proof``, their siblings up to the root.

    These three replace columns of the same name.
    """
    top = F.from_json(F.lit("[]"), PROOF).alias("proof")
    level = 1
    while path_exists(spark, f"{folder}/all/{level + 1}"):
        level += 1
    root = spark.read.parquet(f"{folder}/all/{level}").select("tree", F.col("digest").alias("root"), top)
    groups = leaf_proofs(root, f"{folder}/all").select(F.col("row").alias("tree"), F.col("digest").alias("group_root"), "root", "proof")
    rows = leaf_proofs(groups, f"{folder}/groups")
    own = [c for c in rows.schema["row"].dataType.names if c not in ("group_root", "root", "proof")]
    return rows.select(*(F.col("row")[c].alias(c) for c in own), "group_root", "root", "proof")
