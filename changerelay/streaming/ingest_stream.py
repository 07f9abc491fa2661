"""Continuous ingest: received change envelopes into the central log as they arrive."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changerelay.plans.context import Job
from changerelay.plans.ingest import APPENDED_COLUMNS, ingest_tick, last_central_seq
from changerelay.schemas import EXPORT_ENVELOPE_SCHEMA, INBOX_SCHEMA, TRACKING_RUN_SCHEMA
from changerelay.session import scratch_location
from changerelay.sources.partitioned import overwrite_partition, read_partitioned
from changerelay.streaming.common import RUN_ONCE, start, table_stream


def _with_epoch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])


APPENDED_SCHEMA = _with_epoch(T.StructType([INBOX_SCHEMA[c] for c in APPENDED_COLUMNS]))
RUN_SCHEMA = _with_epoch(T.StructType(
    [T.StructField("run_uid", T.StringType()), T.StructField("batch_id", T.StringType())]
    + [f for f in TRACKING_RUN_SCHEMA.fields if f.name not in ("run_uid",)]))


def ingest_micro_batch(job: Job, envelopes: DataFrame, epoch: int, output: str, now: dt.datetime | None) -> None:
    """Ingest one micro-batch against the central log as stored so far.

    The log is the given central table plus what earlier micro-batches
    appended; this micro-batch's own earlier attempt is left out, so a replay
    recomputes the same rows.  Envelopes whose batch was logged in an earlier
    micro-batch (a redelivered file or copy) are skipped.
    """
    spark = job.spark
    appended_loc = os.path.join(output, "appended")
    runs_loc = os.path.join(output, "runs")
    earlier = F.col("epoch") < F.lit(int(epoch))
    appended_before = read_partitioned(spark, appended_loc, APPENDED_SCHEMA).where(earlier)
    runs_before = read_partitioned(spark, runs_loc, RUN_SCHEMA).where(earlier).select("batch_id")
    central = job.table("inbox_log").select("change_uid", "central_seq").unionByName(
        appended_before.select("change_uid", "central_seq"))
    fresh = envelopes.join(runs_before, "batch_id", "left_anti")
    tick = ingest_tick(job, fresh, central, now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                       last_central_seq(central))
    overwrite_partition(tick.appended, appended_loc, "epoch", int(epoch))
    overwrite_partition(tick.audit, os.path.join(output, "audit"), "epoch", int(epoch))
    overwrite_partition(tick.outcomes, os.path.join(output, "outcomes"), "epoch", int(epoch))
    overwrite_partition(tick.quarantine, os.path.join(output, "quarantine"), "epoch", int(epoch))
    # Runs are written last: a batch counts as ingested once its run row exists.
    overwrite_partition(tick.runs, runs_loc, "epoch", int(epoch))


def start_ingest_stream(job: Job, source: str, output: str, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None, now: dt.datetime | None = None):
    stream = table_stream(job.spark, source, EXPORT_ENVELOPE_SCHEMA, max_files_per_trigger)

    def each(df, epoch):
        ingest_micro_batch(job, df, epoch, output, now)

    return start(stream.writeStream.foreachBatch(each), os.path.join(output, "_checkpoint"), trigger)


def appended_rows(spark: SparkSession, output: str) -> DataFrame:
    return read_partitioned(spark, os.path.join(output, "appended"), APPENDED_SCHEMA).select(*APPENDED_COLUMNS)


def stream_ingest(spark: SparkSession, folder: str, output: str | None = None,
                  now: dt.datetime | None = None) -> DataFrame:
    """Run the ingest stream once over the received envelopes; return the appended central rows."""
    job = Job(spark, folder)
    output = output or scratch_location(spark, "stream-ingest")
    q = start_ingest_stream(job, os.path.join(folder, "export_envelopes.parquet"), output, RUN_ONCE, now=now)
    q.awaitTermination()
    return appended_rows(spark, output)
