"""Exact percentiles of large groups, by narrowing the range that holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changerelay.session import checkpoint_dir
from changerelay.sources.tables import BROADCAST_ROW_LIMIT, bounded_broadcast

#: Parts that a range is cut into at each step.
BINS = 4096


def percentiles(rows: DataFrame, group: str, value: str, percents: dict[str, int]) -> DataFrame:
    """For each ``group``, the smallest ``value`` (long) that at least so many percent of its values don't exceed.

    ``percents`` names a column for each percentage from 1 to 100. No group is sorted: each step counts the values in equal parts of
    the range that holds the percentile and goes on with one part, until a single value is left. NULL values don't count;
    groups without values have no row. ``group`` may be a struct, in which NULL equals NULL.
    """
    checkpoint_dir(rows.sparkSession)
    counts = rows.where(F.col(value).isNotNull()).groupBy(F.col(group).alias("group"), F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    wanted = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(p).alias("percent")) for name, p in percents.items()])
    sought = counts.groupBy("group").agg(F.sum("n").alias("all"), F.min("value").alias("low"), F.max("value").alias("high")) \
        .select("group", "low", "high", F.col("all"), F.inline(wanted)).select("group", "name", "low", "high", F.expr("(percent * all + 99) div 100").alias("rank")).checkpoint(eager=True)
    while not sought.where("low < high").isEmpty():
        part = F.expr(f"(value - low) div ((high - low) div {BINS} + 1)")
        parts = counts.join(bounded_broadcast(sought, BROADCAST_ROW_LIMIT), "group").where("value between low and high") \
            .groupBy("group", "name", "low", "high", "rank", part.alias("part")).agg(F.sum("n").alias("n"))
        through = F.sum("n").over(Window.partitionBy("group", "name").orderBy("part"))
        size = F.expr(f"(high - low) div {BINS} + 1")
        start = F.col("low") + F.col("part") * size
        sought = parts.withColumn("through", through).where("through >= rank and through - n < rank") \
            .select("group", "name", start.alias("low"), F.least(F.col("high"), start + size - 1).alias("high"), (F.col("rank") - F.col("through") + F.col("n")).alias("rank")).checkpoint(eager=True)
    return sought.groupBy(F.col("group").alias(group)).agg(*[F.max(F.when(F.col("name") == name, F.col("low"))).alias(name) for name in percents])
