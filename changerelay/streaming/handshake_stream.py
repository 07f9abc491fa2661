"""Continuous handshake: answer arriving requests and store the answers at the source."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changerelay.operators import handshake as hs
from changerelay.plans.context import Job
from changerelay.plans.handshake import centre_answers, reply_envelopes
from changerelay.schemas import ACK_ENVELOPE_SCHEMA
from changerelay.session import scratch_location
from changerelay.sources.partitioned import overwrite_partition, read_partitioned
from changerelay.streaming.common import RUN_ONCE, start, table_stream
from changerelay.streaming.ingest_stream import appended_rows

STATUS_ROW_SCHEMA = T.StructType([
    T.StructField("change_uid", T.StringType()), T.StructField("status_uid", T.StringType()),
    T.StructField("batch_id", T.StringType()), T.StructField("pos", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()), T.StructField("epoch", T.LongType()),
])


def handshake_micro_batch(job: Job, acks: DataFrame, epoch: int, output: str, missing_status: int,
                          ingested: str | None = None) -> None:
    """Answer one micro-batch of requests from the centre's current state, with what the ingest stream appended."""
    centre = job.table("inbox_log").select("change_uid", "central_seq", "status_uid")
    if ingested is not None:
        centre = centre.unionByName(appended_rows(job.spark, ingested).select(*centre.columns))
    answered = centre_answers(job, acks, centre, missing_status).persist()
    try:
        overwrite_partition(reply_envelopes(answered), os.path.join(output, "replies"), "epoch", int(epoch))
        rows = answered.select("change_uid", "status_uid", "batch_id", "pos", "received_at")
        overwrite_partition(rows, os.path.join(output, "status"), "epoch", int(epoch))
    finally:
        answered.unpersist()


def start_handshake_stream(job: Job, source: str, output: str, missing_status: int = hs.RESEND_MISSING,
                           trigger: dict | None = None, max_files_per_trigger: int | None = None,
                           ingested: str | None = None):
    """Start answering the requests at ``source``; ``ingested`` is the output folder of the ingest stream, if one runs."""
    stream = table_stream(job.spark, source, ACK_ENVELOPE_SCHEMA, max_files_per_trigger)

    def each(df, epoch):
        handshake_micro_batch(job, df, epoch, output, missing_status, ingested)

    return start(stream.writeStream.foreachBatch(each), os.path.join(output, "_checkpoint"), trigger)


def source_statuses(job: Job, output: str) -> DataFrame:
    """The stored answer of every outbox change named by a request; the last request wins."""
    rows = read_partitioned(job.spark, os.path.join(output, "status"), STATUS_ROW_SCHEMA)
    latest = rows.groupBy("change_uid").agg(
        F.max_by("status_uid", F.struct("received_at", "batch_id", "pos")).alias("status_uid"))
    return latest.join(job.table("outbox").select("change_uid"), "change_uid", "left_semi")


def stream_handshake(spark: SparkSession, folder: str, missing_status: int = hs.RESEND_MISSING,
                     output: str | None = None) -> DataFrame:
    """Run the handshake stream once over the received requests; return the stored statuses."""
    job = Job(spark, folder)
    output = output or scratch_location(spark, "stream-handshake")
    q = start_handshake_stream(job, os.path.join(folder, "ack_envelopes.parquet"), output, missing_status, RUN_ONCE)
    q.awaitTermination()
    return source_statuses(job, output)
