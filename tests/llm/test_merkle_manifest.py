from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from weft.llm import merkle_manifest as manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def test_row_digest(spark):
    df = spark.sql("SELECT 12L AS id, 'é' AS text, CAST(NULL AS STRING) AS gone, '' AS empty")
    assert df.select(manifest.row_digest("id", "text", "gone", "empty")).first()[0] == digest("2:12", "2:é", "-", "0:")


def test_proofs_of_trees_of_many_sizes(spark, scratch):
    sizes = {None: 2, "": 1, "a": 3, "b": 82, "c": 10, "é": 250}
    rows = spark.createDataFrame([(g, i, "x" * (i % 7), i) for g, n in sizes.items() for i in range(n)], "part string, id long, text string, root long")
    leaves = rows.withColumn("leaf", manifest.row_digest("part", "id", "text"))
    manifest.store_manifest(leaves, "part", ["id"], "leaf", f"{scratch}/m")
    found = manifest.read_proofs(spark, f"{scratch}/m").withColumn("folded", manifest.fold("leaf", "proof")).collect()
    assert len(found) == sum(sizes.values())
    roots = {g: root_of([r["leaf"] for r in sorted((r for r in found if r["part"] == g), key=lambda r: r["id"])]) for g in sizes}
    root = root_of(list(roots.values()))
    assert all(r["group_root"] == roots[r["part"]] and r["root"] == r["folded"] == root for r in found)
    assert {len(r["proof"]) for r in found if r["part"] == "é"} == {6 + 2}
    assert all(r["id"] == len(r["text"]) + 7 * (r["id"] // 7) for r in found)


def test_another_text_leads_to_another_root(spark, scratch):
    rows = spark.range(20).select("id", F.lit("g").alias("part"), manifest.row_digest("id").alias("leaf"))
    manifest.store_manifest(rows, "part", ["id"], "leaf", f"{scratch}/m")
    forged = manifest.read_proofs(spark, f"{scratch}/m").where(manifest.fold(manifest.row_digest(F.col("id") + 1), "proof") == F.col("root"))
    assert forged.count() == 0


@pytest.mark.parametrize("copies", [0, 1, 5])
def test_empty_tables_and_repeated_rows(spark, scratch, copies):
    rows = spark.createDataFrame([(None, 1)] * copies, "part string, id long").withColumn("leaf", manifest.row_digest("part", "id"))
    manifest.store_manifest(rows, "part", ["id"], "leaf", f"{scratch}/m")
    found = manifest.read_proofs(spark, f"{scratch}/m").collect()
    assert len(found) == copies and {r["root"] for r in found} == ({root_of([digest("-", "1:1")] * copies)} if copies else set())
