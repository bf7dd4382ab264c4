"""How hosts relate: names that are easily taken for one another, and circles of hosts that link to each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.plans.crawl import host_url_counts, link_graph_build
from weft.session import cut_lineage

MAX_TYPOS = 2


def without_one_letter(names: Column) -> Column:
    """The names, and each of them with any one of its characters left out."""

    def shorten(name: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1))),
                           lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))

    return F.array_distinct(F.concat(names, F.flatten(F.transform(names, shorten))))


def lookalike_pairs(names: DataFrame) -> DataFrame:
    """``name_a, name_b, distance`` of all pairs of distinct ``name`` that one or two edits turn into each other.

    Names so close become equal when one or two characters are left out of each, so only names that
    share such a rest are compared.
    """
    rests = without_one_letter(without_one_letter(F.array("name")))
    keyed = cut_lineage(names.select("name", F.explode(F.array_distinct(F.transform(rests, lambda r: F.xxhash64(r)))).alias("rest")))
    distance = F.levenshtein("name_a", "name_b", MAX_TYPOS)
    return (keyed.withColumnRenamed("name", "name_a").join(keyed.withColumnRenamed("name", "name_b"), "rest")
            .where(F.col("name_a") < F.col("name_b")).select("name_a", "name_b", distance.alias("distance"))
            .where(F.col("distance") > 0).distinct())


def lookalike_hosts(spark: SparkSession, base: str) -> DataFrame:
    """Crawled hosts whose names differ by one or two characters, with the number of URLs known of each."""
    hosts = cut_lineage(host_url_counts(spark, base).select(F.col("canonical_host").alias("name"), "n_urls"))
    pairs = lookalike_pairs(hosts.select("name"))
    return (pairs.join(hosts.toDF("name_a", "n_urls_a"), "name_a").join(hosts.toDF("name_b", "n_urls_b"), "name_b")
            .select(F.col("name_a").alias("host_a"), F.col("name_b").alias("host_b"), "distance", "n_urls_a", "n_urls_b"))


def triangle_counts(pairs: DataFrame) -> DataFrame:
    """``node, n_neighbors, n_triangles`` of an undirected graph of distinct pairs ``a, b`` with a < b.

    Each edge points to its end with more neighbours. No node then has many edges that leave it, however
    many lead to it, and each triangle is found once, at the node whose two edges both leave.
    """
    pairs = cut_lineage(pairs)
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    degrees = cut_lineage(ends.groupBy("node").agg(F.count("*").alias("n_neighbors")))
    weighted = pairs.join(degrees.toDF("a", "n_a"), "a").join(degrees.toDF("b", "n_b"), "b")
    low, high = F.struct(F.col("n_a").alias("n"), F.col("a").alias("node")), F.struct(F.col("n_b").alias("n"), F.col("b").alias("node"))
    arcs = cut_lineage(weighted.select(F.least(low, high).alias("src"), F.greatest(low, high).alias("dst")))
    corners = arcs.withColumnRenamed("dst", "near").join(arcs.withColumnRenamed("dst", "far"), "src").where(F.col("near") < F.col("far"))
    closed = corners.join(arcs.toDF("near", "far"), ["near", "far"], "left_semi")
    counts = closed.select(F.explode(F.array("src.node", "near.node", "far.node")).alias("node")).groupBy("node").agg(F.count("*").alias("n_triangles"))
    return degrees.join(counts, "node", "left").select("node", "n_neighbors", F.coalesce("n_triangles", F.lit(0)).cast("long").alias("n_triangles"))


def host_link_triangles(spark: SparkSession, base: str) -> DataFrame:
    """How many of each host's neighbours in the link graph are neighbours themselves; link farms come near 1."""
    links = link_graph_build(spark, base).where(F.col("src_host") != F.col("dst_host"))
    pairs = links.select(F.least("src_host", "dst_host").alias("a"), F.greatest("src_host", "dst_host").alias("b")).distinct()
    possible = F.col("n_neighbors") * (F.col("n_neighbors") - 1) / 2
    return triangle_counts(pairs).select(F.col("node").alias("host"), "n_neighbors", "n_triangles",
                                         F.when(possible > 0, F.col("n_triangles") / possible).alias("density"))
