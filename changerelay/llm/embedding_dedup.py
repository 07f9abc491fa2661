"""Near-duplicate vectors: all pairs of one label above a cosine, found exactly with cover trees.

A cover tree nests its points in balls whose radii halve from level to level, down to balls of a few points. Two trees are searched together: a pair
of nodes whose balls are too far apart holds no link, one whose balls are close enough holds nothing but links, and
only the rest is opened. Links are counted and merged into components in the task, so no list of pairs is written.

Equal vectors are one point with a weight. The points of a label are dealt into blocks of bounded size, and each pair
of blocks is a task of its own. In many dimensions, points without near neighbours are all about equally far apart, so
no bound can spare two blocks from being compared; the work for a label grows with the square of its blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changerelay.llm.components import connected_components
from changerelay.llm.text import own_names, without
from changerelay.session import checkpoint_dir, ship_package

#: Rounding errors of distances stay far below this.
_SLACK = 1e-6
#: Nodes of at most this many points aren't divided further: comparing all their points at once is quicker.
LEAF = 64


class CoverTree:
    """Points on the unit sphere. Node i holds the points ``order[begin[i]:end[i]]``, all within ``radius[i]`` of its centre."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.centre, self.radius, self.begin, self.end, self.children = [], [], [], [], []
        self.order = np.arange(len(points))
        self._grow(0, len(points), 0, 2.0)
        self.centre, self.radius, self.begin, self.end = map(np.array, (self.centre, self.radius, self.begin, self.end))

    def _grow(self, begin: int, end: int, centre: int, size: float) -> int:
        """Adds a node and, at half its size and so on, the nodes below it. Its centre is the first of its points."""
        levels = [(begin, end, centre, size, -1)]
        while levels:
            begin, end, centre, size, parent = levels.pop()
            away = distance(self.points[self.order[begin:end]], self.points[centre])
            node = len(self.centre)
            self.centre.append(centre)
            self.radius.append(float(away.max()) if end - begin > 1 else 0.0)
            self.begin.append(begin)
            self.end.append(end)
            self.children.append([])
            if parent >= 0:
                self.children[parent].append(node)
            if end - begin <= LEAF:
                continue
            while size > self.radius[node] and size > _SLACK:
                size /= 2
            if size <= _SLACK:  # points that can't be told apart
                levels += [(i, min(i + LEAF, end), int(self.order[i]), 0.0, node) for i in range(begin, end, LEAF)]
                continue
            at, left, alone = begin, self.order[begin:end].copy(), []
            while len(left) and len(alone) < LEAF:  # after that many balls of few points, the rest isn't worth dividing
                near = distance(self.points[left], self.points[centre if at == begin else left[0]]) <= size
                near[0] |= at != begin
                inside, left = left[near], left[~near]
                if at == begin:
                    inside = np.concatenate([[centre], inside[inside != centre]])
                elif len(inside) < LEAF // 4:  # balls of few points share a leaf, whatever its radius
                    alone.append(inside)
                    continue
                self.order[at:at + len(inside)] = inside
                levels.append((at, at + len(inside), int(inside[0]), size, node))
                at += len(inside)
            self.order[at:end] = np.concatenate([*alone, left])
            levels += [(i, min(i + LEAF, end), int(self.order[i]), size, node) for i in range(at, end, LEAF)]
        return 0


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a * b).sum(axis=-1), 0))


def search(left: CoverTree, right: CoverTree, least: float, weight: np.ndarray, offset: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the points of two trees with a cosine of ``least`` or more.

    Returns for each point (those of ``right`` come from ``offset`` on) the weight of the points it is linked to, and the
    smallest number of a point of its component. With one tree on both sides, each pair counts once.
    """
    same, reach = left is right, math.sqrt(2 - 2 * least)
    total, root = np.zeros(len(weight)), np.arange(len(weight))
    ranges, pairs_a, pairs_b = [], [], []
    kids = [[np.array(c, dtype=np.int64) for c in t.children] for t in (left, right)]
    heap = [np.concatenate([[0], np.cumsum(weight[t.order + o])]) for t, o in ((left, 0), (right, offset))]
    p, q = np.zeros(1, np.int64), np.zeros(1, np.int64)
    shift = [np.zeros(len(weight) + 1), np.zeros(len(weight) + 1)]
    while len(p):
        near = np.concatenate([distance(left.points[left.centre[p[i:i + 65536]]], right.points[right.centre[q[i:i + 65536]]]) for i in range(0, len(p), 65536)])
        span = left.radius[p] + right.radius[q]
        open_ = near - span <= reach + _SLACK
        full = open_ & (near + span < reach - _SLACK)
        if same:
            full &= (p != q) | (left.radius[p] * 2 < reach - _SLACK)
        for a, b in zip(p[full].tolist(), q[full].tolist(), strict=True):
            ranges.append((a, b))
        one = (left.end[p] - left.begin[p] <= LEAF) & (right.end[q] - right.begin[q] <= LEAF)
        last = open_ & ~full & one
        for i, j in zip(p[last].tolist(), q[last].tolist(), strict=True):
            a, b = left.order[left.begin[i]:left.end[i]], right.order[right.begin[j]:right.end[j]]
            near_a, near_b = np.nonzero(left.points[a] @ right.points[b].T >= least - _SLACK)
            if same and i == j:
                near_a, near_b = near_a[near_a < near_b], near_b[near_a < near_b]
            a, b = a[near_a], b[near_b]
            linked = (left.points[a] * right.points[b]).sum(axis=1) >= least
            pairs_a.append(a[linked])
            pairs_b.append(b[linked] + offset)
        rest = np.flatnonzero(open_ & ~full & ~one)
        next_p, next_q = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for a, b in zip(p[rest].tolist(), q[rest].tolist(), strict=True):
            x, y = kids[0][a], kids[1][b]
            if same and a == b:
                i, j = np.triu_indices(len(x))
                next_p.append(x[i])
                next_q.append(x[j])
            elif len(x) and (not len(y) or left.radius[a] >= right.radius[b]):
                if len(y) and left.radius[a] == right.radius[b]:
                    next_p.append(np.repeat(x, len(y)))
                    next_q.append(np.tile(y, len(x)))
                else:
                    next_p.append(x)
                    next_q.append(np.full(len(x), b))
            else:
                next_p.append(np.full(len(y), a))
                next_q.append(y)
        p, q = np.concatenate(next_p), np.concatenate(next_q)
    for a, b in ranges:
        (i, j), (k, m) = (left.begin[a], left.end[a]), (right.begin[b], right.end[b])
        shift[0][i] += heap[1][m] - heap[1][k]
        shift[0][j] -= heap[1][m] - heap[1][k]
        if same and a == b:
            total[left.order[i:j]] -= weight[left.order[i:j]]
        else:
            shift[1][k] += heap[0][j] - heap[0][i]
            shift[1][m] -= heap[0][j] - heap[0][i]
        # All points of both nodes are one component: tie each to the left centre.
        for points in (left.order[i:j], right.order[k:m] + offset):
            pairs = np.full(len(points), left.centre[a])
            root = root if (root[points] == root[pairs]).all() else _merged(root, points, pairs)
    total[left.order] += np.cumsum(shift[0])[:len(left.order)]
    total[right.order + offset] += np.cumsum(shift[1])[:len(right.order)]
    a, b = (np.concatenate([np.zeros(0, np.int64), *pairs]) for pairs in (pairs_a, pairs_b))
    np.add.at(total, a, weight[b])
    np.add.at(total, b, weight[a])
    return total, _merged(root, a, b)


def _merged(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each component after adding the links a to b."""
    while len(a):
        x, y = root[a], root[b]
        if (x == y).all():
            break
        root = root.copy()
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    return root


def unit_vectors(column: pa.ChunkedArray) -> np.ndarray:
    rows = np.array(column.to_pylist(), dtype=np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@own_names
def link_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
                 least: float = 0.93, block: int = 2048) -> DataFrame:
    """Adds to each vector ``n_links``, the other vectors of its label with a cosine of ``least`` or more; ``component_id``,
    the smallest id that links lead to, its own included; and ``kept``, whether that is its own. They replace columns of these names.

    Vectors that are NULL, zero or hold NULL, NaN or infinity have no links, nor have those without a label; vectors of
    different lengths aren't linked. Rows that repeat an id are vectors of their own.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    vectors = without(vectors, "n_links", "component_id", "kept")
    value = F.transform(vector_column, lambda x: x.cast("double"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col(label_column).isNotNull() & F.forall(value, finite) & F.exists(value, lambda x: x != 0)
    keyed = vectors.withColumn("_point", F.when(usable, F.struct(F.col(label_column).alias("label"), F.transform(value, lambda x: x + 0.0).alias("vector"))))
    points = keyed.filter("_point is not null").groupBy("_point").agg(F.count(F.lit(1)).alias("weight"), F.min(id_column).alias("first")) \
        .withColumn("node", F.monotonically_increasing_id()).withColumn("_group", F.struct("_point.label", F.size("_point.vector"))).checkpoint()
    sizes = points.groupBy("_group").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = points.join(sizes, "_group").withColumn("own", own) \
        .select("_group", "node", "weight", F.col("_point.vector").alias("vector"), "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")) \
        .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})

    def compare(table: pa.Table) -> pa.Table:
        side = (table.column("own").to_numpy() != table.column("i").to_numpy()).astype(int)
        by = np.argsort(side, kind="stable")
        first, rows = int((side == 0).sum()), unit_vectors(table.column("vector"))[by]
        node, weight = table.column("node").to_numpy()[by], table.column("weight").to_numpy()[by].astype(float)
        if first in (0, len(rows)) and table.column("i")[0].as_py() != table.column("j")[0].as_py():
            return pa.table({"node": node[:0], "links": pa.array([], pa.int64()), "root": node[:0]})
        if first == len(rows):
            total, root = search(tree := CoverTree(rows), tree, least, weight, 0)
        else:
            total, root = search(CoverTree(rows[:first]), CoverTree(rows[first:]), least, weight, first)
        some = total > 0
        return pa.table({"node": node[some], "links": np.rint(total[some]).astype(np.int64), "root": node[root[some]]})

    found = dealt.select("_group", "i", "j", "own", "node", "weight", "vector").groupBy("_group", "i", "j") \
        .applyInArrow(compare, "node long, links long, root long").checkpoint()
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    joined = points.select("_point", "node", "weight", "first").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(roots, "node", "left") \
        .withColumn("root", F.coalesce("root", "node"))
    least_id = joined.groupBy("root").agg(F.min("first").alias("_least"))
    joined = joined.join(least_id, "root").select(F.col("_point"), (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("_links"), "_least")
    return keyed.join(joined, "_point", "left").select(
        *[F.col(f"`{c}`") for c in vectors.columns], F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("_least", id_column).alias("component_id"), F.coalesce(F.coalesce("_least", id_column) == F.col(id_column), F.lit(True)).alias("kept"))


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """For each embedding, its near-duplicates of the same label (cosine 0.93 or more) and the component they form."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label")
    return link_vectors(vectors).select("vec_id", "n_links", "component_id", "kept")
