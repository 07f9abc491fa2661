"""Adaptive batch-size jobs over link telemetry, and the export that uses the sizes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changerelay.operators import controller as C
from changerelay.functions import wire as W
from changerelay.operators import export as ex
from changerelay.operators import wire
from changerelay.plans.context import DEFAULT_NOW, Job
from changerelay.plans.export import export_tick, write_export_tick
from changerelay.schemas import READY_TO_SEND
from changerelay.session import checkpoint_dir


def settings(job: Job) -> DataFrame:
    return C.effective_settings(job.dim("link_settings"))


def trace(job: Job, span: int = C.DEFAULT_SPAN) -> DataFrame:
    return C.controller_trace(job.table("link_telemetry"), settings(job), span)


def probe_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Download speed of each probe sample in Mbps, or -1 when it failed."""
    return C.probe_speed(Job(spark, folder).table("link_telemetry"))


def transfer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Success rate and seconds per successful object of each transfer."""
    return C.transfer_metrics(Job(spark, folder).table("link_telemetry"))


def controller_config(spark: SparkSession, folder: str) -> DataFrame:
    """Effective controller settings per link: defaults, clamped values and the starting size."""
    return settings(Job(spark, folder))


def speed_ema(spark: SparkSession, folder: str, span: int = C.DEFAULT_SPAN) -> DataFrame:
    """Smoothed download speed per link after each probe."""
    t = trace(Job(spark, folder), span)
    return t.where(F.col("kind") == "probe").select("link_id", "seq", "ema_speed")


def duration_ema(spark: SparkSession, folder: str, span: int = C.DEFAULT_SPAN) -> DataFrame:
    """Smoothed seconds per successful object per link after each transfer."""
    t = trace(Job(spark, folder), span)
    return t.where(F.col("kind") == "transfer").select("link_id", "seq", "ema_duration")


def adaptive_batch_size(spark: SparkSession, folder: str, span: int = C.DEFAULT_SPAN) -> DataFrame:
    """Batch size per link after each transfer, and the action that produced it."""
    t = trace(Job(spark, folder), span)
    return t.where(F.col("kind") == "transfer").select("link_id", "seq", "ema_duration", "count", "action")


def state(job: Job, span: int = C.DEFAULT_SPAN) -> DataFrame:
    return C.link_state(trace(job, span), settings(job), job.table("link_telemetry").join(
        job.dim("link_settings").select("link_id"), "link_id", "left_semi"))


def link_state(spark: SparkSession, folder: str, span: int = C.DEFAULT_SPAN) -> DataFrame:
    """Each link's controller state after all its telemetry."""
    return state(Job(spark, folder), span)


def gate(link_states: DataFrame) -> DataFrame:
    return link_states.select("link_id", "company_id", "batch_size", (F.col("batch_size") > 0).alias("sends"))


def link_gate(spark: SparkSession, folder: str, span: int = C.DEFAULT_SPAN) -> DataFrame:
    """Which links may send, and how many changes."""
    return gate(state(Job(spark, folder), span))


def adaptive_claim(job: Job, sizes: DataFrame, size_cap: int) -> DataFrame:
    """Each company's claim with its own size; ``size_cap`` is a literal upper bound on all sizes."""
    ready = ex.company_scope(ex.with_outbox_columns(job.changes_at(READY_TO_SEND)), job.dim("branches"))
    sized = ready.join(sizes.where(F.col("batch_size") > 0).select("company_id", "batch_size"), "company_id", "inner")
    # No backlog is sorted whole: only what the largest size would claim is ranked by company.
    w = Window.partitionBy("company_id").orderBy(*ex.claim_order())
    return (ex.claim(sized, size_cap).withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") <= F.col("batch_size")).drop("_rank", "batch_size"))


def adaptive_export_tick(job: Job, span: int = C.DEFAULT_SPAN, now: dt.datetime = DEFAULT_NOW):
    """One export tick where each company's batch size is its link's current size.

    Returns an ``ExportTick`` (batch, new outbox, audit, status updates), as the
    fixed-size export does; offline links and companies without a link send nothing.
    """
    flagged, cap = adaptive_batches(job, span)
    return export_tick(job, cap, now, flagged=flagged)


def adaptive_batches(job: Job, span: int = C.DEFAULT_SPAN) -> tuple[DataFrame, int]:
    """The claims of all companies by their links' sizes, with superseded changes flagged, and the largest size possible."""
    cap = int(settings(job).agg(F.max("max_count")).first()[0] or 0)
    sizes = gate(state(job, span)).where(F.col("company_id").isNotNull())
    return ex.superseded_flag(adaptive_claim(job, sizes, cap)), cap


def run_adaptive_export_tick(job: Job) -> None:
    """Run and store the tick of ``job.now`` in ``job.state`` as ``run_export_tick`` does, with each link's current size."""
    checkpoint_dir(job.spark)
    flagged, cap = adaptive_batches(job)
    write_export_tick(export_tick(job, cap, job.now, flagged=flagged.checkpoint(eager=True)), job.state, job.now)


def adaptive_export(spark: SparkSession, folder: str, span: int = C.DEFAULT_SPAN,
                    now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Export where each company's batch size is its link's current adaptive size."""
    return adaptive_export_tick(Job(spark, folder), span, now).batch


def link_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Per link and day: transfers, changes attempted and delivered, seconds spent, batch sizes used,
    and the batches and changes the centre received from the link's company that day.

    Telemetry copies count once, and so do envelope copies; a payload that is
    not valid JSON counts as a batch of no changes.  Days come from the sample
    time and the receive time.  Both sides are reduced to one row per
    (link, day) before they meet, and the links table (one row per link) is
    broadcast if it is small enough.
    """
    job = Job(spark, folder)
    transfers = (job.table("link_telemetry").where(F.col("kind") == "transfer")
                 .dropDuplicates(["link_id", "seq"]))
    sent = transfers.groupBy("link_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum("attempted").alias("attempted"),
        F.sum(F.coalesce(F.col("succeeded"), F.lit(0))).alias("succeeded"),
        F.sum("duration_s").alias("seconds"),
        F.min("attempted").alias("min_batch"),
        F.max("attempted").alias("max_batch"))
    envelopes = wire.validate_payloads(wire.dedupe_envelopes(job.table("export_envelopes")))
    items = F.when(F.col("is_valid"), F.size(W.payload_elements(F.col("payload")))).otherwise(F.lit(0))
    per_company = envelopes.groupBy("company_id", F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("batches"), F.sum(items).alias("changes"))
    links = job.dim("link_settings").select("link_id", "company_id")
    received = per_company.join(links, "company_id", "inner").select("link_id", "day", "batches", "changes")
    both = sent.join(received, ["link_id", "day"], "full_outer").join(links, "link_id", "left")
    zero = F.lit(0).cast("long")
    return both.select(
        "link_id", "company_id", "day",
        F.coalesce(F.col("transfers"), zero).alias("transfers"),
        F.coalesce(F.col("attempted"), zero).cast("long").alias("attempted"),
        F.coalesce(F.col("succeeded"), zero).cast("long").alias("succeeded"),
        F.coalesce(F.col("seconds"), F.lit(0.0)).alias("seconds"),
        "min_batch", "max_batch",
        F.coalesce(F.col("batches"), zero).alias("batches"),
        F.coalesce(F.col("changes"), zero).cast("long").alias("changes"))
