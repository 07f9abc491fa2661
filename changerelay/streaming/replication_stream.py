"""Continuous replication: changes are sent, ingested and confirmed as they arrive, and those lost on the way are sent again.

Each micro-batch adds its changes to those that still wait, and runs whole rounds over them until nothing moves. So a lost change
leaves again although its row doesn't arrive anew, and one that the centre refuses is tried once more with every micro-batch.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changerelay.operators import export as ex
from changerelay.plans import store
from changerelay.plans.catch_up import complete_passes, left_moving, run_series
from changerelay.plans.context import DEFAULT_NOW, Job
from changerelay.schemas import MARK_SENT, OUTBOX_SCHEMA, PROCESSED, READY_TO_SEND
from changerelay.session import scratch_location
from changerelay.sources.partitioned import read_partitioned
from changerelay.streaming.common import RUN_ONCE, start, table_stream

ENTERED_SCHEMA = T.StructType([T.StructField("change_uid", T.StringType()), T.StructField("company_id", T.IntegerType()), T.StructField("tick", T.StringType())])


def _entered(job: Job) -> DataFrame:
    return read_partitioned(job.spark, os.path.join(job.state, "entered"), ENTERED_SCHEMA)


def replicate_micro_batch(job: Job, changes: DataFrame, epoch: int, batch_size: int = ex.DEFAULT_BATCH_SIZE) -> None:
    """Replicates one micro-batch of outbox rows with what earlier ones left; outputs are stored in ``job.state``.

    A repeated micro-batch goes on where its first attempt stopped. A change that entered before isn't taken again.
    """
    series = f"{epoch:012d}"
    moving = ex.with_outbox_columns(changes).where(job.codes.has("status_uid", READY_TO_SEND) | job.codes.has("status_uid", MARK_SENT))
    new = ex.company_scope(moving, job.dim("branches")).dropDuplicates(["change_uid"]).join(_entered(job).where(F.col("tick") < series), "change_uid", "left_anti")
    store.store_tick({"entered": new.select("change_uid", "company_id")}, job.state, series)
    before = complete_passes(job).where(F.col("tick") < series).agg(F.max("tick")).first()[0]
    if before is not None:
        new = new.unionByName(left_moving(job, before))
    run_series(job, series, new, batch_size)


def start_replication_stream(spark: SparkSession, folder: str, source: str, output: str, batch_size: int = ex.DEFAULT_BATCH_SIZE, trigger: dict | None = None,
                             max_files_per_trigger: int | None = None, now: dt.datetime | None = None):
    """Start replicating the outbox files at ``source``; the tables are stored under ``output``. Without ``now``, the clock's time counts."""
    stream = table_stream(spark, source, OUTBOX_SCHEMA, max_files_per_trigger)

    def each(changes, epoch):
        time = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        replicate_micro_batch(Job(changes.sparkSession, folder, output, time), changes, epoch, batch_size)

    return start(stream.writeStream.foreachBatch(each), os.path.join(output, "_checkpoint"), trigger)


def replication_outcomes(job: Job) -> DataFrame:
    """What became of every change that entered: 'delivered', 'superseded' by a newer version in its batch, or 'failed'."""
    centre = store.current_central_log(job.spark, job.tables.table("inbox_log"), job.state)
    held = centre.select("change_uid").distinct().withColumn("held", F.lit(True))
    replaced = store.stored_statuses(job.spark, job.state).where(job.codes.has("stored_uid", PROCESSED)).select("change_uid", F.lit(True).alias("replaced"))
    outcome = F.when(F.col("held"), "delivered").when(F.col("replaced"), "superseded").otherwise("failed")
    return _entered(job).join(held, "change_uid", "left").join(replaced, "change_uid", "left").select("change_uid", "company_id", outcome.alias("outcome"))


def stream_replication(spark: SparkSession, folder: str, batch_size: int = ex.DEFAULT_BATCH_SIZE, output: str | None = None, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Run the replication stream once over the outbox and return what became of each change that was ready or in flight."""
    output = output or scratch_location(spark, "stream-replication")
    start_replication_stream(spark, folder, os.path.join(folder, "outbox.parquet"), output, batch_size, RUN_ONCE, now=now).awaitTermination()
    return replication_outcomes(Job(spark, folder, output, now))
