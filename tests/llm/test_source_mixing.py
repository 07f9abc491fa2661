import random
from collections import defaultdict

import pytest

from changerelay.llm.source_mixing import mix_sources, mixed_corpus

SCHEMA = "doc_id long, text string, source string, Size string"


def targets(sizes, weights=(5, 2, 1)):
    """Water-filling as stated: share by weight, stop at twice the size, share the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    out, free, left = {}, set(order), 1.5 * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] >= 2 * sizes[s]}
        out |= {s: 2 * sizes[s] for s in full} if full else {s: level * weight[s] for s in free}
        left -= sum(out[s] for s in full)
        free = free - full if full else set()
    return out


def test_sources_meet_their_targets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join("w" * rng.randrange(1, 4) for _ in range(int(rng.paretovariate(1.1) * 20) % 3000)), rng.choice(["a", "a", "a", "b", "B", "é", "🙂", None]), "clash")
            for i in range(1500)]
    rows += [(5000, None, "a", ""), (5001, "", "empty", ""), (None, "one two", "b", ""), *[(7, "same text of six words here", "a", "")] * 400]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    size, taken = defaultdict(int), defaultdict(int)
    for _, text, source, _ in rows:
        size[source] += len((text or "").split())
    for r in got:
        taken[r.source] += r.taken
        assert r.taken in (0, r.size, 2 * r.size) and r.source_size == size[r.source]
    want = targets(size)
    for r in got:
        assert r.target == pytest.approx(want[r.source])
    for source, words in taken.items():
        assert abs(words - want[source]) <= 12  # half of the shortest documents
    again = mix_sources(docs.repartition(5)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    mixed = mixed_corpus(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(taken.values())


def test_empty_tables_and_texts_without_words(spark):
    docs = spark.createDataFrame([(1, None, None, ""), (2, " ", "a", "")], SCHEMA)
    assert mix_sources(docs.limit(0)).count() == 0
    assert [(r.size, r.target, r.taken) for r in mix_sources(docs).collect()] == [(0, 0, 0)] * 2
