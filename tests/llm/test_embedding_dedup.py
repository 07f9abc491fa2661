import numpy as np

from changerelay.llm.components import connected_components
from changerelay.llm.embedding_dedup import link_vectors


def expected(rows, least):
    good = [v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v) for _, v, label, _ in rows]
    unit = [np.array(v, float) / np.linalg.norm(v) if g else None for (_, v, _, _), g in zip(rows, good, strict=True)]
    links = [[j for j in range(len(rows)) if j != i and good[i] and good[j] and rows[i][2] == rows[j][2] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= least]
             for i in range(len(rows))]
    out = []
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        out.append((rows[i][0], len(links[i]), min(rows[j][0] for j in seen)))
    return sorted(out)


def test_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = []
    for label in (0, 1):
        for _ in range(12):
            centre = rng.normal(size=8)
            rows += [(0, (centre + rng.normal(size=8) * s).tolist(), label, 1) for s in rng.choice([0.01, 0.1, 0.25, 0.5], rng.integers(1, 14))]
    rows += [(0, rows[0][1], 0, 1)] * 30 + [(0, (np.array(rows[0][1]) * 5).tolist(), 0, 1), (0, [0.0] * 8, 0, 1), (0, None, 0, 1), (0, rows[0][1], None, 1),
             (0, [None] + [1.0] * 7, 1, 1), (0, [float("nan")] * 8, 1, 1), (0, [float("inf")] * 8, 1, 1), (0, [1.0, 2.0], 1, 1), (0, [1.0, 2.0], 1, 1), (0, [], 1, 1)]
    rows = [(int(i), *r[1:]) for i, r in zip(rng.permutation(len(rows)), rows, strict=True)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, N_links int")
    for block in (16, 5000):
        got = link_vectors(table, block=block).collect()
        assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == expected(rows, 0.93)
        assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert link_vectors(table.limit(0)).count() == 0


def test_components_of_long_paths_and_large_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(1000, 1500)] + [(1499, 2), (7, 7), (9, 8), (8, 9)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 2 for i in [2, 5, *range(1000, 1500)]} | {8: 8, 9: 8}
