"""Storing the outputs of a tick, and reading the outbox with its stored statuses.

Parquet files cannot be updated in place, so a tick's status changes are kept
as rows ``(change_uid, status_uid, step, tick)`` and the current status of a
change is its newest row.  Every output of a tick is written as the
``tick=<tick>`` partition of its table, statuses apart for each step: a
retried tick replaces exactly its own output and no other tick's.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changerelay.schemas import CHANGE_SCHEMA
from changerelay.sources.partitioned import overwrite_partition, read_partitioned
from changerelay.sources.tables import BROADCAST_ROW_LIMIT, bounded_broadcast

STATUS_ROWS_SCHEMA = T.StructType([
    T.StructField("change_uid", T.StringType()), T.StructField("status_uid", T.StringType()),
    T.StructField("step", T.IntegerType()), T.StructField("tick", T.StringType()),
])

# Changes captured from business tables, by table and tick.
CAPTURED_SCHEMA = T.StructType([*CHANGE_SCHEMA.fields, T.StructField("source", T.StringType()), T.StructField("tick", T.StringType())])

# Newer statuses of rows in the central log, by insert number.
CENTRAL_STATUS_SCHEMA = T.StructType([
    T.StructField("central_seq", T.LongType()), T.StructField("status_uid", T.StringType()), T.StructField("tick", T.StringType()),
])

# Order of the steps within one tick: export marks, handshake answers, received replies, repairs.
EXPORT_STEP, HANDSHAKE_STEP, REPLY_STEP, REPAIR_STEP = 1, 2, 3, 4


def tick_name(now: dt.datetime) -> str:
    """A sortable tick label."""
    return now.strftime("%Y%m%dT%H%M%S")


def store_tick(outputs: dict[str, DataFrame], location: str, tick: str, last: tuple[str, ...] = ()) -> None:
    """Write each output as the ``tick`` partition of ``<location>/<name>``; names in ``last`` go last."""
    names = [n for n in outputs if n not in last] + [n for n in last if n in outputs]
    for name in names:
        overwrite_partition(outputs[name], os.path.join(location, name), "tick", tick)


def store_statuses(updates: DataFrame, location: str, tick: str, step: int) -> None:
    """Store the ``(change_uid, new_status_uid)`` rows of one step of a tick."""
    rows = updates.select("change_uid", F.col("new_status_uid").alias("status_uid"))
    overwrite_partition(rows, os.path.join(location, "status", f"step={step}"), "tick", tick)


def stored_statuses(spark: SparkSession, location: str, before: str | None = None) -> DataFrame:
    """The newest stored status (by tick, then step) of every change that has any: ``change_uid``, ``stored_uid``.

    Only ticks earlier than ``before`` count, if it is given.
    """
    rows = read_partitioned(spark, os.path.join(location, "status"), STATUS_ROWS_SCHEMA)
    if before is not None:
        rows = rows.where(F.col("tick") < before)
    return rows.groupBy("change_uid").agg(F.max_by("status_uid", F.struct("tick", "step")).alias("stored_uid"))


def captured_changes(spark: SparkSession, location: str) -> DataFrame:
    """The changes that captures added to the outbox, with their ``source`` and ``tick``."""
    return read_partitioned(spark, os.path.join(location, "captured"), CAPTURED_SCHEMA)


def written_outbox(spark: SparkSession, outbox: DataFrame, location: str) -> DataFrame:
    """The outbox with captured changes, each at the status it was written with."""
    captured = captured_changes(spark, location)
    return outbox if captured.isEmpty() else outbox.unionByName(captured.select(*outbox.columns))


def changes_at(spark: SparkSession, outbox: DataFrame, location: str, at, before: str | None = None) -> DataFrame:
    """The outbox changes whose current status passes the predicate ``at`` (a function of the status column).

    The outbox is never joined whole. Changes that it holds at such a status come from a filtered scan, less those with a newer
    stored status; changes that only their stored status puts there, such as lost ones, are few and are looked up by id.
    """
    stored = stored_statuses(spark, location, before)
    resting = outbox.where(at(F.col("status_uid"))).join(stored.select("change_uid"), "change_uid", "left_anti")
    # As many as wait at this status, not as many as were ever stored.
    returned = bounded_broadcast(stored.where(at(F.col("stored_uid"))), BROADCAST_ROW_LIMIT)
    moved = outbox.join(returned, "change_uid", "inner").withColumn("status_uid", F.col("stored_uid"))
    return resting.select(*outbox.columns).unionByName(moved.select(*outbox.columns))


def current_outbox(spark: SparkSession, outbox: DataFrame, location: str, before: str | None = None) -> DataFrame:
    """The outbox with each change's newest stored status (by tick, then step) applied.

    Only ticks earlier than ``before`` count, if it is given.
    """
    latest = stored_statuses(spark, location, before).withColumnRenamed("stored_uid", "_stored_status")
    j = outbox.join(latest, "change_uid", "left")
    return j.select(*[F.coalesce(F.col("_stored_status"), F.col("status_uid")).alias("status_uid")
                      if c == "status_uid" else F.col(c) for c in outbox.columns])


def current_central_log(spark: SparkSession, inbox: DataFrame, location: str, before: str | None = None) -> DataFrame:
    """The central log with the rows that ticks (earlier than ``before``, if given) appended to it."""
    schema = T.StructType(list(inbox.schema.fields) + [T.StructField("tick", T.StringType())])
    appended = read_partitioned(spark, os.path.join(location, "appended"), schema)
    if before is not None:
        appended = appended.where(F.col("tick") < before)
    return inbox.unionByName(appended.drop("tick"))
