"""Streaming jobs: restart over new input gives the batch jobs' results."""

import os

import pytest
from pyspark.sql import functions as F

from changerelay.plans import controller as Cp
from changerelay.plans import export as E
from changerelay.plans import ingest as I
from changerelay.plans.context import Job
from changerelay.streaming import controller_stream, export_stream, ingest_stream
from changerelay.streaming.common import RUN_ONCE
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sf001():
    return os.path.join(data_root(), "sf0.01")


def split_table(spark, src, dst_dir, order_col, parts=2):
    """Write ``src`` into ``dst_dir`` as ``parts`` files in ``order_col`` order; return their paths."""
    from pyspark.sql import Window

    df = spark.read.parquet(src).where(F.col(order_col).isNotNull())
    numbered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(parts):
        part = numbered.where(F.col("_part") == i + 1).drop("_part")
        path = os.path.join(dst_dir, f"staging-{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def publish(path, dst_dir, i):
    """Move one staged part's file into the watched folder (a new file appears)."""
    name = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
    os.rename(os.path.join(path, name), os.path.join(dst_dir, f"part-{i}.parquet"))


def test_controller_stream_restart_equals_batch(spark, sf001, scratch):
    watched = os.path.join(scratch, "telemetry")
    os.makedirs(watched)
    staged = split_table(spark, f"{sf001}/link_telemetry.parquet", scratch, "seq")
    job = Job(spark, sf001)
    out = os.path.join(scratch, "out")
    for i, path in enumerate(staged):
        publish(path, watched, i)
        controller_stream.start_controller_stream(job, watched, out, RUN_ONCE).awaitTermination()
    streamed = controller_stream.published_state(job, out).toPandas().set_index("link_id").sort_index()
    batch = Cp.link_state(spark, sf001).toPandas().set_index("link_id").sort_index()
    assert streamed.equals(batch)


def test_ingest_stream_restart_equals_batch(spark, sf001, scratch):
    watched = os.path.join(scratch, "envelopes")
    os.makedirs(watched)
    staged = split_table(spark, f"{sf001}/export_envelopes.parquet", scratch, "received_at")
    job = Job(spark, sf001)
    out = os.path.join(scratch, "out")
    for i, path in enumerate(staged):
        publish(path, watched, i)
        ingest_stream.start_ingest_stream(job, watched, out, RUN_ONCE).awaitTermination()
    streamed = ingest_stream.appended_rows(spark, out)
    batch = I.ingest_batch(spark, sf001)
    cols = [c for c in batch.columns if c not in ("central_seq", "received_at")]
    assert sorted(map(tuple, streamed.select(*cols).collect())) == sorted(map(tuple, batch.select(*cols).collect()))
    seqs = [r.central_seq for r in streamed.select("central_seq").collect()]
    top = spark.read.parquet(f"{sf001}/inbox_log.parquet").agg(F.max("central_seq")).first()[0]
    assert len(seqs) == len(set(seqs)) and min(seqs) > top


def test_ingest_stream_replay_appends_nothing(spark, sf001, scratch):
    job = Job(spark, sf001)
    out = os.path.join(scratch, "out")
    source = os.path.join(sf001, "export_envelopes.parquet")
    ingest_stream.start_ingest_stream(job, source, out, RUN_ONCE).awaitTermination()
    first = ingest_stream.appended_rows(spark, out).count()
    # Replaying the same micro-batch (as after a failure before its commit) rewrites only its own output.
    ingest_stream.ingest_micro_batch(job, job.table("export_envelopes"), 0, out, None)
    assert ingest_stream.appended_rows(spark, out).count() == first


def test_export_stream_sends_every_ready_change_once(spark, sf001, scratch):
    watched = os.path.join(scratch, "outbox")
    os.makedirs(watched)
    staged = split_table(spark, f"{sf001}/outbox.parquet", scratch, "origin_seq")
    job = Job(spark, sf001)
    out = os.path.join(scratch, "out")
    for i, path in enumerate(staged):
        publish(path, watched, i)
        export_stream.start_export_stream(job, watched, out, trigger=RUN_ONCE).awaitTermination()
    outcomes = export_stream.export_outcomes(spark, out)
    ready = E.company_scope(spark, sf001).where(F.col("status_uid").isin(
        [r.status_uid for r in job.table("replication_status").where("status = 1").collect()]))
    ids = [r.change_uid for r in outcomes.select("change_uid").collect()]
    staged_ids = spark.read.parquet(*[os.path.join(watched, f) for f in os.listdir(watched)
                                      if f.endswith(".parquet")]).count()
    assert staged_ids == spark.read.parquet(f"{sf001}/outbox.parquet").count() - \
        spark.read.parquet(f"{sf001}/outbox.parquet").where("origin_seq is null").count()
    assert len(ids) == len(set(ids))
    assert set(ids) == {r.change_uid for r in ready.where("origin_seq is not null").collect()}


def test_export_stream_in_one_micro_batch_equals_backlog_drain(spark, sf001):
    outcomes = export_stream.stream_export(spark, sf001)
    sent = {r.change_uid for r in outcomes.where("outcome = 'sent'").collect()}
    assert sent == {r.change_uid for r in E.backlog_drain(spark, sf001).collect()}
