"""Corpus jobs checked against direct Python implementations of their rules."""

import re
from itertools import combinations

import pytest
import regex

from tests.conftest import sf_dir
from weft.functions.pii import PII_RULES
from weft.plans import corpus, records

WORD = regex.compile(r"[\p{L}\p{Nd}]+")


def _texts(spark, data):
    return {r.record_id: r.text for r in records.texts(spark, sf_dir(data)).select("record_id", "text").collect()}


def _shingles(text, n=5):
    w = WORD.findall(text.lower())
    if not w:
        return set()
    if len(w) < n:
        return {" ".join(w)}
    return {" ".join(w[i:i + n]) for i in range(len(w) - n + 1)}


def _brute_pairs(texts):
    keep = {}
    for rid, t in sorted(texts.items()):
        keep.setdefault(t, rid)
    sh = {rid: _shingles(t) for t, rid in keep.items()}
    out = {}
    for a, b in combinations(sorted(sh), 2):
        if sh[a] and sh[b]:
            j = len(sh[a] & sh[b]) / len(sh[a] | sh[b])
            if j >= 0.8:
                out[(a, b)] = j
    return keep, out


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_near_duplicates_and_clusters(spark, data):
    texts = _texts(spark, data)
    keep, want = _brute_pairs(texts)
    got = {(r.id_a, r.id_b): r.jaccard for r in corpus.near_duplicate_pairs(spark, sf_dir(data)).collect()}
    for pair, j in got.items():
        assert pair in want and abs(want[pair] - j) < 1e-9
    assert len(set(got) & set(want)) >= 0.9 * len(want)
    parent = {}

    def find(x):
        while parent.get(x, x) != x:
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for rid, t in texts.items():
        union(rid, keep[t])
    for a, b in want:
        union(a, b)
    comp = {}
    for rid in texts:
        comp.setdefault(find(rid), []).append(rid)
    expect = {r: min(c) for c in comp.values() if len(c) > 1 for r in c}
    got_c = {r.record_id: r.cluster_id for r in corpus.duplicate_clusters(spark, sf_dir(data)).collect()}
    assert got_c == expect


def _key(line):
    return " ".join(line.lower().split())


@pytest.mark.parametrize("data", ["odd"])
def test_boilerplate_strip(spark, data):
    texts = _texts(spark, data)
    n = len(texts)
    recs = {}
    for rid, t in texts.items():
        for k in {_key(x) for x in t.split("\n")}:
            recs.setdefault(k, set()).add(rid)
    common = {k for k, s in recs.items() if len(s) >= 3 and len(s) >= 0.01 * n}
    want = {}
    for rid, t in texts.items():
        seen, kept, removed = set(), [], 0
        for line in t.split("\n"):
            k = _key(line)
            if (k == "" or k in common or any(p in k for p in ("license", "copyright", "all rights reserved"))
                    or k in seen):
                removed += 1
            else:
                seen.add(k)
                kept.append(line)
        want[rid] = ("\n".join(kept), removed)
    got = {r.record_id: (r.text, r.n_removed) for r in corpus.boilerplate_line_strip(spark, sf_dir(data)).collect()}
    assert got == want


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_pii_redaction(spark, data):
    texts = _texts(spark, data)
    got = {r.record_id: r for r in corpus.pii_redaction(spark, sf_dir(data)).collect()}
    assert set(got) == set(texts)
    total = 0
    for rid, t in texts.items():
        counts = {}
        for kind, pattern, marker in PII_RULES:
            counts[kind] = len(re.findall(pattern, t))
            t = re.sub(pattern, marker, t)
        r = got[rid]
        assert r.text == t
        assert (r.n_email, r.n_secret, r.n_ip, r.n_id, r.n_phone) == tuple(counts[k] for k in
                                                                          ("email", "secret", "ip", "id", "phone"))
        total += sum(counts.values())
    assert total > 0


def test_pii_examples(spark):
    # Made-up personal data for the test.
    text = ("mail a.b@x.example.org, key tok_live_ABCDEFGHIJKLMNOP12, ip 10.0.0.255, not 1.2.3.4.5, "
            "id 123-45-6789, phone +1 (555) 123-4567 and 555-0000")
    df = spark.createDataFrame([(1, text)], "record_id long, text string")
    r = corpus.redact_texts(df).first()
    assert r.text == ("mail <EMAIL>, key <SECRET>, ip <IP>, not 1.2.3.4.5, id <ID>, phone <PHONE> and <PHONE>")
    again = corpus.redact_texts(spark.createDataFrame([(1, r.text)], "record_id long, text string")).first()
    assert again.text == r.text and again.n_phone == 0


def test_corpus_split_laws(spark):
    out = corpus.corpus_split(spark, sf_dir("sf0.01")).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.group_id, set()).add(r.split)
    assert all(len(s) == 1 for s in by_group.values())
    assert {r.split for r in out} <= {"train", "valid", "test"}
    again = {r.record_id: r.split for r in corpus.corpus_split(spark, sf_dir("sf0.01")).collect()}
    assert again == {r.record_id: r.split for r in out}


def test_each_quality_signal_is_computed_once(spark):
    texts = spark.createDataFrame([(1, "short text"), (2, "seven letters " * 30)], "record_id long, text string")
    passed = texts.where(corpus.rejection().isNull())
    assert [r["record_id"] for r in passed.collect()] == [2]
    plan = passed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(r"(?U)[\p{L}\p{Nd}\s]+") == 1


def test_no_text_that_shares_a_passage_is_overlooked(spark, scratch):
    items = [(1, "s", "one two three four five six seven eight nine ten", ""), (2, "s", "only three words", "")]
    spark.createDataFrame(items, "item_id long, suite string, text string, answer string").write.parquet(f"{scratch}/eval_items.parquet")
    texts = spark.createDataFrame([
        (1, "x Two, three four five six SEVEN eight nine y"), (2, "two three four five six seven eight y nine"),
        (3, "Only three words"), (4, "other words"), (5, "")], "record_id long, text string")
    suspects = corpus._suspects(spark, scratch, texts)
    assert {r["record_id"] for r in suspects.collect()} >= {1, 3} and suspects.where("record_id = 2").isEmpty()
    hits = corpus.contamination_hits(spark, scratch, suspects).collect()
    assert {tuple(r) for r in hits} == {tuple(r) for r in corpus.contamination_hits(spark, scratch, texts).collect()} == {(1, 1, 1), (3, 2, 1)}
