import random
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from weft.operators.graph import pagerank
from weft.plans import crawl, hosts


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_all_close_names_are_found(spark):
    rng = random.Random(1)
    names = sorted({"".join(rng.choices("ab.é", k=rng.randint(1, 7))) for _ in range(150)} | {"example.com", "examp1e.com", "exmaple.com", "a"})
    found = {tuple(r) for r in hosts.lookalike_pairs(spark.createDataFrame([(n,) for n in names], "name string")).collect()}
    assert found == {(a, b, d) for a, b in combinations(names, 2) if (d := distance(a, b)) <= 2}


def test_lookalike_hosts(spark):
    urls = {r["canonical_host"]: r["n_urls"] for r in crawl.host_url_counts(spark, sf_dir("sf0.01")).collect()}
    found = {tuple(r) for r in hosts.lookalike_hosts(spark, sf_dir("sf0.01")).collect()}
    assert found == {(a, b, d, urls[a], urls[b]) for a, b in combinations(sorted(urls), 2) if (d := distance(a, b)) <= 2}


def test_triangles_around_a_hub(spark):
    rng = random.Random(2)
    edges = {(0, n) for n in range(1, 60)} | {tuple(sorted(rng.sample(range(60), 2))) for _ in range(200)}
    near = {n: {b if a == n else a for a, b in edges if n in (a, b)} for n in range(60)}
    found = {r["node"]: (r["n_neighbors"], r["n_triangles"]) for r in hosts.triangle_counts(spark.createDataFrame(sorted(edges), "a long, b long")).collect()}
    assert found == {n: (len(near[n]), sum(b in near[a] for a, b in combinations(near[n], 2))) for n in range(60)}


def test_host_link_triangles(spark):
    links = crawl.link_graph_build(spark, sf_dir("sf0.01")).select("src_host", "dst_host").distinct().collect()
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {r["host"]: tuple(r)[1:] for r in hosts.host_link_triangles(spark, sf_dir("sf0.01")).collect()}
    assert set(found) == set(near)
    for host, others in near.items():
        n, pairs = sum(b in near[a] for a, b in combinations(others, 2)), len(others) * (len(others) - 1) / 2
        assert found[host] == (len(others), n, n / pairs if pairs else None)


def test_host_pagerank_solves_its_equations(spark):
    links = crawl.link_graph_build(spark, sf_dir("sf0.001")).select("src_host", "dst_host").collect()
    edges = Counter((a, b) for a, b in links if a != b)
    place = {host: i for i, host in enumerate(sorted({h for edge in edges for h in edge}))}
    flow = np.zeros((len(place), len(place)))
    for (a, b), weight in edges.items():
        flow[place[b], place[a]] = weight
    flow[:, flow.sum(axis=0) == 0] = 1
    exact = np.linalg.solve(np.eye(len(place)) - 0.85 * flow / flow.sum(axis=0), np.full(len(place), 0.15 / len(place)))
    found = {r["host"]: r["rank"] for r in crawl.host_pagerank(spark, sf_dir("sf0.001")).collect()}
    assert set(found) == set(place) and all(abs(found[h] - exact[i]) < 1e-8 for h, i in place.items())


def test_pagerank_makes_its_edges_once(spark):
    made = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def weight(n):
        made.add(1)
        return n

    rows = spark.createDataFrame([("a", "b", 1), ("b", "a", 2), ("b", "c", 2)], "src string, dst string, n long")
    ranks = pagerank(rows.select("src", "dst", weight("n").alias("weight")))
    assert abs(sum(r["rank"] for r in ranks.collect()) - 1) < 1e-6
    assert made.value == 3
