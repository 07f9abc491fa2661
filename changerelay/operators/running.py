"""Running totals and neighbours over ordered groups of any size.

A plain window puts each group into one task. Here the rows are dealt into ranges of the full order and written once. Every
range is then worked on by itself, and what the ranges before it hold of the same group is added from a small table. Only a range's
first and last group can reach into another range, so that table has at most two rows for each range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changerelay.session import checkpoint_dir


def running(rows: DataFrame, by: list[str], order: list[str], sums: dict[str, Column] | None = None, largest: dict[str, Column] | None = None,
            following: dict[str, str] | None = None) -> DataFrame:
    """Adds, for each row of a group ``by`` in ``order``, results over this row and the group's earlier ones.

    ``sums`` and ``largest`` name new columns and what is added up or compared; NULL doesn't count. ``following`` names new columns
    for the next row's value of a column, in a struct ``value``, which is NULL for the group's last row. ``by`` holds no NULL, and
    ``order`` tells all rows of a group apart (NULL comes first).
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    sums, largest, following = sums or {}, largest or {}, following or {}
    own = rows.withColumns({f"_{name}": value for name, value in (sums | largest).items()})
    dealt = own.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *by, *order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)

    group, place = F.struct(*by), F.struct(*order)
    ends = dealt.groupBy("_range").agg(F.min(group).alias("first"), F.max(group).alias("last")) \
        .select("_range", F.explode(F.array_distinct(F.array("first", "last"))).alias("group")).select("_range", "group.*")
    parts = dealt.join(F.broadcast(ends), ["_range", *by]).groupBy(*by, "_range").agg(
        *[F.sum(f"_{name}").alias(f"_{name}") for name in sums], *[F.max(f"_{name}").alias(f"_{name}") for name in largest],
        *[F.min_by(F.struct(F.col(column).alias("value")), place).alias(f"_{name}") for name, column in following.items()])
    ranges = Window.partitionBy(*by).orderBy("_range")
    earlier = ranges.rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(*by, "_range", *[F.sum(f"_{name}").over(earlier).alias(f"_before_{name}") for name in sums],
                           *[F.max(f"_{name}").over(earlier).alias(f"_before_{name}") for name in largest],
                           *[F.lead(f"_{name}").over(ranges).alias(f"_before_{name}") for name in following])

    within = Window.partitionBy("_range", *by).orderBy(*order)
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = dealt.withColumns({name: F.sum(f"_{name}").over(so_far) for name in sums} | {name: F.max(f"_{name}").over(so_far) for name in largest}
                            | {name: F.lead(F.struct(F.col(column).alias("value"))).over(within) for name, column in following.items()})
    zero = F.lit(0)
    return out.join(F.broadcast(carried), ["_range", *by], "left").select(
        *rows.columns, *[(F.coalesce(name, zero) + F.coalesce(f"_before_{name}", zero)).alias(name) for name in sums],
        *[F.greatest(name, f"_before_{name}").alias(name) for name in largest], *[F.coalesce(name, f"_before_{name}").alias(name) for name in following])
