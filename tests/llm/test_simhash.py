import random

import numpy as np
import xxhash

from weft.llm.simhash import candidate_keys, keep_one_of_each_group, near_duplicate_groups, simhash


def slow_simhash(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def rows(rng):
    base = [" ".join(rng.choices(["Red", "green", "blue", "über", "x"], k=rng.randint(0, 60))) for _ in range(40)]
    edited = [t + " tail" for t in base[:20]]
    return [(i, t, 1) for i, t in enumerate([*base, *edited, *base[:10], None, "", "  ", "word " * 50_000])]


def test_groups_match_all_pairs(spark):
    data = rows(random.Random(3)) + [(0, "again", 1), (None, "again", 1)]
    prints = {t: slow_simhash(t) for _, t, _ in data}
    assert all(simhash(t, 3) == p for t, p in prints.items())
    label = {p: p for p in prints.values()}
    for _ in label:  # spread the smallest label until nothing can change
        for a in label:
            label[a] = min(label[b] for b in label if (a ^ b).bit_count() <= 3)
    first = {}
    for i, t, _ in data:
        if i is not None:
            first[label[prints[t]]] = min(i, first.get(label[prints[t]], i))
    want = sorted(str((i, first[label[prints[t]]])) for i, t, _ in data)
    docs = spark.createDataFrame(data, "doc_id long, text string, id int")
    assert sorted(str((r["id"], r["group_id"])) for r in near_duplicate_groups(docs).collect()) == want
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(label.values()))
    assert keep_one_of_each_group(docs.limit(0)).count() == 0


def test_repeated_rows_leave_one(spark):
    docs = spark.createDataFrame([(1, "a b c d")] * 3 + [(None, "e f g h")] * 2 + [(2, None), (3, "")], "doc_id long, text string")
    assert sorted(str(r["doc_id"]) for r in keep_one_of_each_group(docs).collect()) == ["1", "2", "None"]


def test_near_fingerprints_share_a_key():
    rng = np.random.default_rng(5)
    a = rng.integers(0, 1 << 63, 20_000, dtype=np.uint64)
    b = a.copy()
    for _ in range(3):
        b ^= np.uint64(1) << rng.integers(0, 64, len(a), dtype=np.uint64)
    for x, y in zip(candidate_keys(a), candidate_keys(b)):
        assert set(x[x >= 0]) & set(y[y >= 0])
