"""Filling the outbox: the changes of a business table since its last captured copy."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changerelay.functions.keys import stable_uid
from changerelay.operators.running import running
from changerelay.plans import store
from changerelay.plans.context import Job, now_lit
from changerelay.schemas import CHANGE_COLUMNS, CHANGE_FIELDS, NIL_UID, READY_TO_SEND
from changerelay.session import checkpoint_dir
from changerelay.sources.partitioned import overwrite_partition, read_partitioned
from changerelay.sources.tables import BROADCAST_ROW_LIMIT, bounded_broadcast


@dataclass(frozen=True)
class Source:
    """A replicated business table: its id, its key column (unique, never NULL), and the branch that owns it."""

    table_uid: str
    key: str
    branch_uid: str | None = None
    replication_type_uid: str = NIL_UID


def _record(columns: list[str]):
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def table_changes(job: Job, source: Source, table: DataFrame, copy: DataFrame, first_seq: int = 1) -> DataFrame:
    """One change, ready to send, for every row of ``table`` that ``copy`` lacks or holds differently, and for every row gone from it.

    The two are compared by a digest of each row, so whole rows aren't shuffled; the records are then read for changed rows only.
    Changes are numbered from ``first_seq`` in the order of their keys, and a rerun gives them the same ids.
    """
    checkpoint_dir(job.spark)
    columns, key = table.columns, source.key

    def digests(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.col(key).alias("_key"), F.unhex(F.md5(_record(columns))).alias(name))

    both = digests(table, "now").join(digests(copy, "before"), "_key", "full")
    changed = both.where(~F.col("now").eqNullSafe(F.col("before"))) \
        .select("_key", F.col("_key").cast("string").alias("primary_key"), F.col("now").isNull().alias("is_delete"), F.lit(0).alias("group"))
    numbered = running(changed, ["group"], ["primary_key"], sums={"place": F.lit(1)}).checkpoint(eager=True)
    left = bounded_broadcast(numbered.where(~F.col("is_delete")).select("_key"), BROADCAST_ROW_LIMIT)
    records = table.select(F.col(key).alias("_key"), _record(columns).alias("data_record")).join(left, "_key", "left_semi")
    seq = F.col("place") + F.lit(first_seq - 1)
    values = {
        "change_uid": stable_uid(F.lit("capture"), F.lit(source.table_uid), seq), "origin_seq": seq, "table_uid": F.lit(source.table_uid), "create_date": now_lit(job.now),
        "create_user_id": F.lit(0), "branch_uid": F.lit(source.branch_uid), "logical_branch_uid": F.lit(source.branch_uid or NIL_UID),
        "replication_type_uid": F.lit(source.replication_type_uid), "station_only": F.lit(False), "secondary_branch_uid": F.lit(None), "station_uid": F.lit(None),
        "status_uid": job.codes.uid_lit(READY_TO_SEND),
    }
    types = dict(CHANGE_FIELDS)
    return numbered.join(records, "_key", "left").select(*[values.get(name, F.col(name)).cast(types[name]).alias(name) for name in CHANGE_COLUMNS])


def run_capture(job: Job, source: Source, table: DataFrame) -> None:
    """Appends the changes of ``table`` since its last capture to the outbox in ``job.state``; the first capture takes every row.

    The table is first written as it is now. That becomes the copy for the next capture by the very write that puts its changes into the outbox,
    so a stop at any point neither loses nor repeats a change. A tick whose changes are in the outbox is not captured again.
    """
    spark, tick = job.spark, store.tick_name(job.now)
    copies = os.path.join(job.state, "copies", source.table_uid)
    captured = store.captured_changes(spark, job.state).where(F.col("source") == source.table_uid)
    last = captured.agg(F.max("tick")).first()[0]
    if last is not None and last >= tick:
        return
    overwrite_partition(table, copies, "tick", tick)
    stored = read_partitioned(spark, copies, T.StructType([*table.schema.fields, T.StructField("tick", T.StringType())]))
    highest = job.table("outbox").agg(F.max("origin_seq")).first()[0]
    changes = table_changes(job, source, stored.where(F.col("tick") == tick).drop("tick"), stored.where(F.col("tick") == F.lit(last)).drop("tick"), (highest or 0) + 1)
    overwrite_partition(changes, os.path.join(job.state, "captured", f"source={source.table_uid}"), "tick", tick)
