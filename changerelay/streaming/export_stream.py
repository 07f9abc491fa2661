"""Continuous export: batch, compact and deliver newly ready changes each micro-batch."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changerelay.functions.keys import stable_uid
from changerelay.operators import export as ex
from changerelay.operators import wire
from changerelay.plans.context import Job
from changerelay.schemas import MARK_SENT, OUTBOX_SCHEMA, PROCESSED
from changerelay.session import scratch_location
from changerelay.sources.partitioned import overwrite_partition, read_partitioned
from changerelay.streaming.common import RUN_ONCE, start, table_stream

STATUS_SCHEMA = T.StructType([
    T.StructField("change_uid", T.StringType()), T.StructField("company_id", T.IntegerType()),
    T.StructField("outcome", T.StringType()), T.StructField("status_uid", T.StringType()),
    T.StructField("epoch", T.LongType()),
])


def export_micro_batch(job: Job, changes: DataFrame, epoch: int, inbox_location: str, status_location: str,
                       batch_size: int) -> None:
    """Drain one micro-batch: cut each company's ready changes into batches, compact, deliver."""
    ready = ex.ready_changes(ex.with_outbox_columns(changes), job.dim("branches"), job.codes)
    flagged = ex.superseded_flag(ex.batch_numbers(ready, batch_size), ["company_id", "batch_no"]).persist()
    try:
        batch = ex.send_position(ex.survivors(flagged), ["company_id", "batch_no"])
        envelopes = wire.encode_changes(batch, ["company_id", "batch_no"]).select(
            stable_uid(F.lit("stream-export"), F.lit(epoch), F.col("company_id"), F.col("batch_no")).alias("batch_id"),
            "company_id", "payload")
        overwrite_partition(envelopes, inbox_location, "tick", str(epoch))
        status = flagged.select(
            "change_uid", "company_id",
            F.when(F.col("superseded"), F.lit("superseded")).otherwise(F.lit("sent")).alias("outcome"),
            F.when(F.col("superseded"), job.codes.uid_lit(PROCESSED)).otherwise(job.codes.uid_lit(MARK_SENT))
            .alias("status_uid"))
        overwrite_partition(status, status_location, "epoch", int(epoch))
    finally:
        flagged.unpersist()


def start_export_stream(job: Job, source: str, output: str, batch_size: int = ex.DEFAULT_BATCH_SIZE,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Start the recurring export over the outbox files at ``source``; outputs go under ``output``."""
    inbox_location = os.path.join(output, "inbox")
    status_location = os.path.join(output, "status")
    stream = table_stream(job.spark, source, OUTBOX_SCHEMA, max_files_per_trigger)

    def each(df, epoch):
        export_micro_batch(job, df, epoch, inbox_location, status_location, batch_size)

    return start(stream.writeStream.foreachBatch(each), os.path.join(output, "_checkpoint"), trigger)


def export_outcomes(spark: SparkSession, output: str) -> DataFrame:
    return read_partitioned(spark, os.path.join(output, "status"), STATUS_SCHEMA).select(
        "change_uid", "company_id", "outcome")


def stream_export(spark: SparkSession, folder: str, batch_size: int = ex.DEFAULT_BATCH_SIZE,
                  output: str | None = None) -> DataFrame:
    """Run the export stream once over the outbox and return each ready change's outcome."""
    job = Job(spark, folder)
    output = output or scratch_location(spark, "stream-export")
    q = start_export_stream(job, os.path.join(folder, "outbox.parquet"), output, batch_size, RUN_ONCE)
    q.awaitTermination()
    return export_outcomes(spark, output)
