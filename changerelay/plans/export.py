"""Export jobs: what every company sends next, and the bookkeeping of a tick."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changerelay.functions.keys import is_blank_key, key_norm
from changerelay.operators import export as ex
from changerelay.operators import wire
from changerelay.operators.runs import latest_open_run as _latest_open_run
from changerelay.operators.runs import sync_interface as _sync_interface
from changerelay.plans import store
from changerelay.plans.context import DEFAULT_NOW, Job, now_lit, tick_text
from changerelay.schemas import CHANGE_COLUMNS, READY_TO_SEND
from changerelay.session import checkpoint_dir

N = ex.DEFAULT_BATCH_SIZE


def _outbox(job: Job) -> DataFrame:
    return ex.with_outbox_columns(job.table("outbox"))


def claimed_batches(job: Job, batch_size: int = N, status: int = READY_TO_SEND) -> DataFrame:
    """Each company's claimed batch: its first N changes at ``status`` in claim order."""
    waiting = ex.company_scope(ex.with_outbox_columns(job.changes_at(status)), job.dim("branches"))
    return ex.claim(waiting, batch_size)


def flagged_batches(job: Job, batch_size: int = N, case_sensitive: bool = False) -> DataFrame:
    return ex.superseded_flag(claimed_batches(job, batch_size), case_sensitive=case_sensitive)


def company_scope(spark: SparkSession, folder: str, company_id: int | None = None) -> DataFrame:
    """Every change with its company; changes with an unknown or NULL branch drop out."""
    job = Job(spark, folder)
    return ex.company_scope(_outbox(job), job.dim("branches"), company_id)


def status_filter(spark: SparkSession, folder: str, status: int = READY_TO_SEND) -> DataFrame:
    """The changes currently at one status code (1 for export, 9 for the handshake)."""
    job = Job(spark, folder)
    return ex.status_filter(_outbox(job), job.codes, status)


def status_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Every change's status uid with its code (NULL when the uid is unknown)."""
    job = Job(spark, folder)
    return _outbox(job).select("change_uid", "status_uid", job.codes.code_of("status_uid").alias("status"))


def export_select(spark: SparkSession, folder: str, batch_size: int = N) -> DataFrame:
    """The claim of one export tick: each company's oldest N ready changes."""
    return claimed_batches(Job(spark, folder), batch_size)


def superseded_changes(spark: SparkSession, folder: str, batch_size: int = N,
                       case_sensitive: bool = False) -> DataFrame:
    """Every claimed change, flagged when a newer version of its key is in the same batch.

    Keys compare without trailing spaces and case; ``case_sensitive`` keeps case apart.
    """
    flagged = flagged_batches(Job(spark, folder), batch_size, case_sensitive)
    return flagged.select("change_uid", "company_id", "table_uid", "primary_key", "origin_seq", "superseded")


def duplicate_keys(spark: SparkSession, folder: str, batch_size: int = N) -> DataFrame:
    """Natural keys that occur more than once in a company's claimed batch."""
    dup = ex.duplicate_keys(claimed_batches(Job(spark, folder), batch_size))
    return dup.select("company_id", "table_uid", "key_norm", "max_seq", "versions")


def drop_superseded(spark: SparkSession, folder: str, batch_size: int = N) -> DataFrame:
    """The claimed batches without their superseded versions (not topped up)."""
    return ex.survivors(flagged_batches(Job(spark, folder), batch_size))


def batch_order(spark: SparkSession, folder: str, batch_size: int = N) -> DataFrame:
    """Send position of every claimed change within its company's batch."""
    ordered = ex.send_position(claimed_batches(Job(spark, folder), batch_size))
    return ordered.select("change_uid", "company_id", "origin_seq", "pos")


class ExportTick(NamedTuple):
    batch: DataFrame      # survivors with company_id and pos, statuses as before the claim
    outbox: DataFrame     # the whole outbox after the tick
    audit: DataFrame      # audit rows of the survivors under their company's open run
    updates: DataFrame    # (change_uid, new_status_uid) of every claimed change


def export_tick(job: Job, batch_size: int = N, now: dt.datetime = DEFAULT_NOW,
                flagged: DataFrame | None = None, case_sensitive: bool = False) -> ExportTick:
    """Claim, compact, mark and audit one export tick for every company.

    ``flagged`` may supply an already claimed and flagged batch (as the
    adaptive export does); ``batch_size`` then only bounds its size.
    """
    if flagged is None:
        flagged = flagged_batches(job, batch_size, case_sensitive)
    batch = ex.send_position(ex.survivors(flagged))
    updates = ex.claim_outcome_status(flagged, job.codes)
    outbox = ex.apply_status_updates(_outbox(job), updates, job.claim_bound(batch_size))
    open_runs = _latest_open_run(job.table("tracking_runs"), job.dim("interfaces"), job.type_codes, job.run_codes)
    audit = ex.export_audit(batch, open_runs, now_lit(now), tick_text(now))
    return ExportTick(batch.select(*CHANGE_COLUMNS, "company_id", "pos"), outbox, audit, updates)


def write_export_tick(tick: ExportTick, location: str, now: dt.datetime = DEFAULT_NOW) -> None:
    """Store a tick: envelopes per company, the status changes and the audit rows.

    Its outputs must come from one written claim, as in ``run_export_tick``.
    """
    label = store.tick_name(now)
    envelopes = export_batch_ids(wire.encode_changes(tick.batch, ["company_id"]), now)
    store.store_tick({
        "batch": tick.batch,
        "envelopes": envelopes.select("batch_id", "company_id", "items", "payload"),
        "export_audit": tick.audit,
    }, location, label)
    store.store_statuses(tick.updates, location, label, store.EXPORT_STEP)


def run_export_tick(job: Job, batch_size: int = N, case_sensitive: bool = False) -> None:
    """Run and store the tick of ``job.now`` in ``job.state``, after the ticks stored there.

    The claim is written once and every output comes from it, so changes that
    arrive meanwhile are never marked as sent.
    """
    checkpoint_dir(job.spark)
    claim = flagged_batches(job, batch_size, case_sensitive).checkpoint(eager=True)
    write_export_tick(export_tick(job, batch_size, job.now, flagged=claim), job.state, job.now)


def export_batch(spark: SparkSession, folder: str, batch_size: int = N,
                 now: dt.datetime = DEFAULT_NOW, case_sensitive: bool = False) -> DataFrame:
    """What every company sends next: claimed survivors in send order (flagship job)."""
    return export_tick(Job(spark, folder), batch_size, now, case_sensitive=case_sensitive).batch


def status_mark(spark: SparkSession, folder: str, batch_size: int = N) -> DataFrame:
    """Outbox statuses after one export tick: survivors at 9, superseded versions at 6."""
    job = Job(spark, folder)
    updates = ex.claim_outcome_status(flagged_batches(job, batch_size), job.codes)
    return ex.apply_status_updates(_outbox(job), updates, job.claim_bound(batch_size)).select("change_uid", "status_uid")


def export_audit(spark: SparkSession, folder: str, batch_size: int = N,
                 now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Audit rows of one export tick."""
    return export_tick(Job(spark, folder), batch_size, now).audit


def latest_open_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per company, the newest in-progress synchronization run."""
    job = Job(spark, folder)
    return _latest_open_run(job.table("tracking_runs"), job.dim("interfaces"), job.type_codes, job.run_codes)


def sync_interface(spark: SparkSession, folder: str) -> DataFrame:
    """Per company, the synchronization interface its ingest runs are logged against."""
    job = Job(spark, folder)
    return _sync_interface(job.dim("interfaces"), job.type_codes)


def backlog_batches(job: Job, batch_size: int = N) -> DataFrame:
    """The whole ready backlog cut into the batches successive ticks would claim, compacted."""
    ready = ex.ready_changes(_outbox(job), job.dim("branches"), job.codes)
    numbered = ex.batch_numbers(ready, batch_size)
    flagged = ex.superseded_flag(numbered, ["company_id", "batch_no"])
    return flagged


def backlog_drain(spark: SparkSession, folder: str, batch_size: int = N) -> DataFrame:
    """Surviving changes of every batch that repeated fixed-size ticks would send."""
    flagged = backlog_batches(Job(spark, folder), batch_size)
    out = ex.send_position(ex.survivors(flagged), ["company_id", "batch_no"])
    return out.select(*CHANGE_COLUMNS, "company_id", "batch_no", "pos")


def backlog_outbox(job: Job, batch_size: int = N) -> DataFrame:
    """The outbox after draining the backlog: survivors at 9, superseded versions at 6."""
    flagged = backlog_batches(job, batch_size)
    updates = ex.claim_outcome_status(flagged, job.codes)
    return ex.apply_status_updates(_outbox(job), updates)


def key_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version(s) of every natural key across the whole outbox.

    A two-step plan that is safe for a hot key: first a partial-aggregated max
    per key (map-side combine), then a join back that keeps the rows at the max.
    """
    job = Job(spark, folder)
    changes = (job.table("outbox")
               .where(~is_blank_key("primary_key") & F.col("table_uid").isNotNull() & F.col("origin_seq").isNotNull())
               .select("table_uid", key_norm("primary_key").alias("key_norm"), "change_uid", "primary_key",
                       "origin_seq", "is_delete", "create_date"))
    newest = changes.groupBy("table_uid", "key_norm").agg(F.max("origin_seq").alias("origin_seq"))
    return changes.join(newest, ["table_uid", "key_norm", "origin_seq"], "left_semi").select(
        "table_uid", "key_norm", "change_uid", "primary_key", "origin_seq", "is_delete", "create_date")


def export_batch_ids(batch: DataFrame, now: dt.datetime, batch_col: str | None = None) -> DataFrame:
    """Attach the ``batch_id`` of each company's (and batch number's) envelope.

    It is made of the tick, company and batch number, padded so that ids sort in that order.
    """
    parts = [F.lpad(F.col(c).cast("string"), 10, "0") for c in ("company_id", batch_col) if c]
    return batch.withColumn("batch_id", F.concat_ws("-", F.lit(now.strftime("%Y%m%dT%H%M%S%f")), *parts))


__all__ = [
    "company_scope", "status_filter", "status_resolve", "export_select", "superseded_changes",
    "duplicate_keys", "drop_superseded", "batch_order", "export_batch", "status_mark", "export_audit",
    "latest_open_run", "sync_interface", "backlog_drain", "key_latest_version", "export_tick", "ExportTick",
    "write_export_tick", "run_export_tick",
]
