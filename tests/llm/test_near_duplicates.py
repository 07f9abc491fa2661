import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from changerelay.llm.near_duplicates import all_overlaps, bag_overlap, bag_signatures, drop_near_duplicates, joining_pairs, maybe_among, near_duplicate_groups


def bag(text):
    words = (text or "").split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a, b):
    a, b = bag(a), bag(b)
    return (a & b).total() / max((a | b).total(), 1)


def edited(rng, text, n):
    words = text.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def texts(rng, n=200):
    return " ".join(f"w{rng.randrange(300)}" for _ in range(n))


def test_signatures_agree_as_often_as_bags_are_similar():
    rng = np.random.default_rng(2)
    element = rng.integers(0, 2**63, 60).astype(np.uint64)
    for _ in range(4):
        a, b = rng.integers(0, 20, 60), rng.integers(0, 20, 60)
        a[:30] = b[:30]
        agree = []
        for turn in range(40):
            seeds = element + np.uint64(turn)
            rows = bag_signatures(np.repeat([0, 1], [(a > 0).sum(), (b > 0).sum()]), np.concatenate([seeds[a > 0], seeds[b > 0]]), np.concatenate([a[a > 0], b[b > 0]]), 2)
            agree.append((rows[0] == rows[1]).mean())
        assert np.mean(agree) == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.03)


def test_overlap_matches_the_definition():
    rng = random.Random(1)
    pairs = [(a := " ".join(rng.choices("ab", k=rng.randrange(40))), rng.choice([a, edited(rng, a, 1) if a else "", " ".join(rng.choices("ab", k=30))])) for _ in range(300)]
    pairs += [(None, None), ("", "a"), ("a b", "a b"), ("a b", "a b c")]
    got = bag_overlap(pa.array([p[0] for p in pairs], pa.string()), pa.array([p[1] for p in pairs], pa.string()))
    assert got.tolist() == pytest.approx([similarity(*p) for p in pairs])


def test_all_overlaps_match_those_of_pairs():
    rng = random.Random(3)
    base = texts(rng, 80)
    rows = [edited(rng, base, rng.randrange(12)) for _ in range(40)] + [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(30)] + [None, "", "a", "a"]
    got = all_overlaps(pa.array(rows, pa.string()))
    assert all(got[i, j] == pytest.approx(similarity(a, b)) for i, a in enumerate(rows) for j, b in enumerate(rows) if i != j)


def test_joining_pairs_connect_what_is_alike():
    alike = np.zeros((6, 6), bool)
    for i, j in [(0, 1), (1, 2), (0, 2), (3, 4)]:
        alike[i, j] = alike[j, i] = True
    assert joining_pairs(alike, np.array([7, 8, 9, 5, 5, 6])) == [(0, 1), (0, 2)]


def test_near_duplicates_inside_a_family_of_looser_variants_are_one_group(spark):
    rng = random.Random(11)
    shared = texts(rng)
    page = lambda own: f"{shared} " + " ".join(f"own{rng.randrange(10**9)}" for _ in range(own))
    rows = [(i, page(20 if i % 100 == 0 else 60)) for i in range(3000)]
    got = {r.doc_id: r for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(r.group_id == (0 if i % 100 == 0 else i) for i, r in got.items())
    assert all((r.n_links > 0) == (i % 100 == 0) for i, r in got.items())


def test_texts_that_nothing_is_compared_with_are_not_shuffled(spark):
    rows = spark.range(20_000).selectExpr("xxhash64(id) as key", "id", "repeat('text ', 9) as text")
    few = maybe_among(rows, rows.filter("id % 10 = 0"), "key")
    got = {r.id for r in few.select("id").collect()}
    assert got >= set(range(0, 20_000, 10)) and len(got) < 4000
    shuffled = [line for line in few._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line]
    assert shuffled and not any("text" in line for line in shuffled)
    assert "SortMergeJoin" not in few._jdf.queryExecution().executedPlan().toString()
    assert maybe_among(rows, rows.limit(0), "key").count() == 0


def test_groups_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(40):
        base = texts(rng)
        rows += [edited(rng, base, n) for n in rng.choices([0, 0, 1, 2, 3, 8, 30], k=rng.randrange(1, 6))]
    hot = texts(rng)
    rows += [hot] * 50 + [edited(rng, hot, 1) for _ in range(60)] + ["one two", "one two", "one three", " ".join(["la"] * 500), " ".join(["la"] * 450), texts(rng, 60_000)]
    ids = rng.sample(range(10_000), len(rows))
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in zip(ids, rows, strict=True):
        for j, b in zip(ids, rows, strict=True):
            if i < j and len(b) < 10_000 > len(a) and similarity(a, b) >= 0.8:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    docs = spark.createDataFrame([*zip(ids, rows, ["clash"] * len(rows), strict=True), (20_000, None, ""), (20_001, "", ""), (20_002, "", ""), (ids[0], rows[0], "clash")],
                                 "doc_id long, text string, Group_Id string")
    got = {r.doc_id: (r.group_id, r.kept) for r in near_duplicate_groups(docs).collect()}
    assert got == {i: (find(i), find(i) == i) for i in ids} | {i: (i, True) for i in (20_000, 20_001, 20_002)}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*{find(i) for i in ids}, 20_000, 20_001, 20_002])
    assert drop_near_duplicates(docs.limit(0)).count() == 0
