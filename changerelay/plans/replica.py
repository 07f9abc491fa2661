"""The replicated rows: building them at the centre, their history, and where source and centre differ."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changerelay.operators import versions as V
from changerelay.operators.export import with_outbox_columns
from changerelay.plans import store
from changerelay.plans.context import Job
from changerelay.schemas import MARK_SENT, PROCESSED, READY_TO_PROCESS, READY_TO_SEND
from changerelay.session import checkpoint_dir, scratch_location
from changerelay.sources.partitioned import read_partitioned
from changerelay.sources.tables import BROADCAST_ROW_LIMIT, bounded_broadcast

STORED = ["primary_key", "data_record", "branch_uid", "change_uid", "origin_seq", "central_seq", "is_delete"]
#: Parts of each replicated table; a tick rewrites only parts with a changed row.
PARTS = 64

VERSION_SCHEMA = T.StructType([
    T.StructField("key_norm", T.StringType()), T.StructField("primary_key", T.StringType()), T.StructField("data_record", T.StringType()),
    T.StructField("branch_uid", T.StringType()), T.StructField("change_uid", T.StringType()), T.StructField("origin_seq", T.LongType()),
    T.StructField("central_seq", T.LongType()), T.StructField("is_delete", T.BooleanType()), T.StructField("tick", T.StringType()),
    T.StructField("table_uid", T.StringType()), T.StructField("part", T.IntegerType()),
])
TOUCHED_SCHEMA = T.StructType([T.StructField(n, t) for n, t in (("table_uid", T.StringType()), ("part", T.IntegerType()), ("tick", T.StringType()))])


def stored_versions(spark: SparkSession, location: str, before: str | None = None) -> DataFrame:
    """The last version of every replicated row, deleted ones included, as ticks (earlier than ``before``, if given) left it.

    Each tick writes the parts that it changes anew; a part's newest copy counts. The list of parts is small and is
    sent to the scan, which skips older copies.
    """
    touched = read_partitioned(spark, os.path.join(location, "touched"), TOUCHED_SCHEMA)
    if before is not None:
        touched = touched.where(F.col("tick") < before)
    newest = touched.groupBy("table_uid", "part").agg(F.max("tick").alias("tick"))
    rows = read_partitioned(spark, os.path.join(location, "versions"), VERSION_SCHEMA)
    return rows.join(bounded_broadcast(newest, BROADCAST_ROW_LIMIT), ["table_uid", "part", "tick"], "left_semi")


def replicated_rows(versions: DataFrame) -> DataFrame:
    """The rows themselves: last versions that are no deletes."""
    return versions.where(~F.col("is_delete")).select(*V.KEY, "primary_key", "data_record", "branch_uid", "change_uid", "origin_seq")


def run_central_apply(job: Job) -> None:
    """Applies the central log to the replicated tables in ``job.state``, in the tick of ``job.now``.

    The first run takes the whole log, later ones the changes that still wait (code 5). The newest version of each row wins, also
    over one that arrived later, and a deleted row's version is kept so that an older change doesn't bring the row back. Applied changes
    are then marked processed (``central_status``), and changes that belong to no row are set aside (``set_aside``).
    A stopped run is simply run again: its tick starts from what earlier ticks left.
    """
    spark, tick = job.spark, store.tick_name(job.now)
    checkpoint_dir(spark)
    before = stored_versions(spark, job.state, tick)
    marked = read_partitioned(spark, os.path.join(job.state, "central_status"), store.CENTRAL_STATUS_SCHEMA).where(F.col("tick") < tick)
    log = job.table("inbox_log")
    waiting = log.where(job.codes.has("status_uid", READY_TO_PROCESS)).join(marked, "central_seq", "left_anti")
    changes = log if before.isEmpty() else waiting
    part = F.pmod(F.hash("key_norm"), F.lit(PARTS)).alias("part")
    fresh = V.newest(V.keyed(changes), ["origin_seq", "central_seq"], STORED).select("*", part).checkpoint(eager=True)
    touched = fresh.select("table_uid", "part").distinct()
    old = before.join(bounded_broadcast(touched, BROADCAST_ROW_LIMIT), ["table_uid", "part"], "left_semi")
    merged = V.newest(old.select(*V.KEY, *STORED).unionByName(fresh.drop("part")), ["origin_seq", "central_seq"], STORED).select("*", part)
    place = os.path.join(job.state, "versions", f"tick={tick}")
    merged.repartition("table_uid", "part").write.mode("overwrite").partitionBy("table_uid", "part").parquet(place)
    done = waiting.where(V.belongs_to_a_row()).select("central_seq", job.codes.uid_lit(PROCESSED).alias("status_uid"))
    store.store_tick({"set_aside": changes.where(~V.belongs_to_a_row()), "central_status": done, "touched": touched}, job.state, tick, last=("touched", "central_status"))


def central_apply(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The replicated rows that the central log leads to."""
    job = Job(spark, folder, state or scratch_location(spark, "replica"))
    run_central_apply(job)
    return replicated_rows(stored_versions(spark, job.state))


def row_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every replicated row with the period in which it was valid."""
    changes = Job(spark, folder).table("outbox").select("table_uid", "primary_key", "origin_seq", "change_uid", "is_delete", "data_record", "create_date")
    return V.periods(V.keyed(changes)).select(*V.KEY, "change_uid", "is_delete", "data_record", "version", "valid_from", "valid_to")


def replica_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Replicated rows whose newest version differs between source and centre, and whether a change on its way will mend it."""
    job = Job(spark, folder)
    checkpoint_dir(spark)
    branches = job.dim("branches").select("branch_uid", F.lit(True).alias("known"))
    moving = job.codes.has("status_uid", READY_TO_SEND) | job.codes.has("status_uid", MARK_SENT)
    source = with_outbox_columns(job.table("outbox")).join(branches, "branch_uid", "left").withColumn("sendable", F.coalesce(moving & F.col("known"), F.lit(False)))
    return V.drift(V.keyed(source), V.keyed(job.table("inbox_log")))
