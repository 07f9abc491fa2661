"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changerelay.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """For each ``a`` or ``b`` (long) of a link: ``node`` and ``root``, the smallest node that links lead to.

    Every node is linked to its smallest neighbour, and its larger neighbours with it, until only stars around the
    smallest nodes are left; the number of passes grows with the logarithm of the longest path. Nodes with very many
    links are joined like any skewed key, never gathered.
    """
    checkpoint_dir(links.sparkSession)

    def state(table: DataFrame):
        return tuple(table.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    # Links point from the larger node to the smaller one.
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct().checkpoint()
    now, before = state(links), None
    while now != before:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        links = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = links.join(least, "a").select(F.greatest("b", "least").alias("a"), F.col("least").alias("b")).filter("a > b") \
            .unionAll(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        before, now = now, state(links)
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
