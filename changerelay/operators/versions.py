"""Versions of replicated rows: changes that share a natural key (table and business key)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changerelay.functions.keys import is_blank_key, key_norm
from changerelay.operators.running import running

KEY = ["table_uid", "key_norm"]


def belongs_to_a_row() -> Column:
    """Whether a change has a natural key and a place among its versions."""
    return ~is_blank_key("primary_key") & F.col("table_uid").isNotNull() & F.col("origin_seq").isNotNull()


def keyed(changes: DataFrame) -> DataFrame:
    """The changes that belong to a row, with ``key_norm``."""
    return changes.where(belongs_to_a_row()).withColumn("key_norm", key_norm("primary_key"))


def newest(changes: DataFrame, order: list[str], keep: list[str]) -> DataFrame:
    """The last version of each key in ``order``, with the columns ``keep``.

    Each task first keeps its own last versions, so a key with very many of them is no task's burden. The result doesn't depend on
    the order of arrival, and merging it with changes that it already holds gives it again.
    """
    last = F.max_by(F.struct(*keep), F.struct(*order))
    return changes.groupBy(*KEY).agg(last.alias("_last")).select(*KEY, "_last.*")


def periods(changes: DataFrame) -> DataFrame:
    """Adds to keyed changes their ``version`` (from 1) and the period ``valid_from`` to ``valid_to`` in which it was the row's state.

    A version starts at the latest date so far, so that a late date doesn't turn time back. The last version's period has no end.
    """
    out = running(changes, KEY, ["origin_seq", "change_uid"], sums={"version": F.lit(1)}, largest={"valid_from": F.col("create_date")}, following={"next": "create_date"})
    return out.withColumn("version", F.col("version").cast("int")) \
        .withColumn("valid_to", F.when(F.col("next").isNotNull(), F.greatest("valid_from", "next.value"))).drop("next")


def drift(source: DataFrame, centre: DataFrame) -> DataFrame:
    """Where the newest versions of ``source`` and ``centre`` differ: ``source_seq``, ``centre_seq``, ``state`` and ``on_its_way``.

    Both are keyed changes; ``source`` also says which may still be ``sendable``. Only numbers are compared at first. The contents,
    as digests, follow for keys at the same version on both sides.
    """
    left = source.groupBy(*KEY).agg(F.max("origin_seq").alias("source_seq"), F.max(F.when(F.col("sendable"), F.col("origin_seq"))).alias("sendable_seq"))
    right = centre.groupBy(*KEY).agg(F.max("origin_seq").alias("centre_seq"))
    both = left.join(right, KEY, "full").checkpoint(eager=True)
    even = both.where("source_seq = centre_seq").select(*KEY, F.col("source_seq").alias("origin_seq"))
    digest = F.md5(F.concat_ws("|", F.coalesce(F.col("is_delete").cast("string"), F.lit("")), F.when(F.col("data_record").isNull(), "").otherwise(F.concat(F.lit("="), F.col("data_record")))))

    def contents(changes: DataFrame) -> DataFrame:
        return changes.select(*KEY, "origin_seq", digest.alias("content")).join(even, [*KEY, "origin_seq"], "left_semi").distinct()

    same = contents(source).join(contents(centre), [*KEY, "origin_seq", "content"], "left_semi").select(*KEY).distinct()
    a, b = F.col("source_seq"), F.col("centre_seq")
    state = F.when(b.isNull(), "missing").when(a.isNull(), "extra").when(b < a, "behind").when(b > a, "ahead").otherwise("different")
    differing = both.where(~F.coalesce(a == b, F.lit(False))).unionAll(both.where("source_seq = centre_seq").join(same, KEY, "left_anti").select(*both.columns))
    on_its_way = F.coalesce(F.col("sendable_seq") > b, b.isNull() & F.col("sendable_seq").isNotNull())
    return differing.select(*KEY, "source_seq", "centre_seq", state.alias("state"), on_its_way.alias("on_its_way"))
