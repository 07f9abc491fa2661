"""Wire-level jobs and the full replication round.

``batch_encode`` turns each company's export batch into the JSON array sent on
the wire, ``batch_deliver`` writes those envelopes into the centre's inbox for
one tick, and ``replication_cycle`` runs export, delivery, ingest and the
handshake for every company as one round.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from changerelay.operators import export as ex
from changerelay.operators import wire
from changerelay.plans import store
from changerelay.plans.context import DEFAULT_NOW, Job, now_lit
from changerelay.plans.export import export_batch_ids, export_tick, flagged_batches
from changerelay.plans.handshake import handshake_tick
from changerelay.plans.ingest import ingest_tick, last_central_seq
from changerelay.session import checkpoint_dir, scratch_location
from changerelay.sources import inbox as inbox_io
from changerelay.sources.changelog import changelog_scan as _scan

N = ex.DEFAULT_BATCH_SIZE


def changelog_scan(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """The outbox read with its fixed 15-column schema."""
    import os

    return _scan(spark, os.path.join(folder, "outbox.parquet") if fmt == "parquet" else folder, fmt)


def encode_batches(batch: DataFrame, now: dt.datetime) -> DataFrame:
    """One envelope per company: ``company_id, batch_id, items, payload`` in send order."""
    envelopes = wire.encode_changes(batch, ["company_id"])
    return export_batch_ids(envelopes, now).select("company_id", "batch_id", "items", "payload")


def batch_encode(spark: SparkSession, folder: str, batch_size: int = N, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Each company's export batch as the JSON array sent on the wire."""
    tick = export_tick(Job(spark, folder), batch_size, now)
    return encode_batches(tick.batch, now)


def batch_deliver(spark: SparkSession, folder: str, batch_size: int = N, now: dt.datetime = DEFAULT_NOW,
                  location: str | None = None, tick: str | None = None) -> DataFrame:
    """Deliver one tick's envelopes into an inbox folder and read the inbox back.

    Without a ``location`` the inbox is a fresh folder in the session's shared
    checkpoint folder.  Delivering the same tick again replaces its envelopes.
    """
    envelopes = batch_encode(spark, folder, batch_size, now).withColumn("received_at", now_lit(now))
    location = location or scratch_location(spark, "inbox")
    tick = tick or now.strftime("%Y%m%dT%H%M%S")
    inbox_io.deliver(envelopes, location, tick)
    return inbox_io.read_inbox(spark, location)


class CycleResult(NamedTuple):
    outbox: DataFrame       # the outbox after export and handshake
    appended: DataFrame     # rows appended to the central log
    runs: DataFrame
    audit: DataFrame
    envelopes: DataFrame
    export_updates: DataFrame     # (change_uid, new_status_uid) set by the export
    handshake_updates: DataFrame  # (change_uid, new_status_uid) set by the handshake


def replication_round(job: Job, batch_size: int = N, missing_status: int = 1,
                      now: dt.datetime = DEFAULT_NOW) -> CycleResult:
    """Export, deliver and ingest at the centre, then the handshake against the updated centre."""
    # The claim is at most N rows per company.  Writing it once cuts the lineage
    # that the batch, the status updates, the ingest and the handshake would
    # otherwise each recompute from the outbox, and gives them all one claim.
    claim = flagged_batches(job, batch_size).checkpoint(eager=True)
    exported = export_tick(job, batch_size, now, flagged=claim)
    batch = exported.batch
    envelopes = encode_batches(batch, now).withColumn("received_at", now_lit(now))
    inbox = job.table("inbox_log")
    ingested = ingest_tick(job, envelopes.select("batch_id", "company_id", "received_at", "payload"), inbox, now,
                           last_central_seq(inbox))
    centre = inbox.select("change_uid", "central_seq", "status_uid").unionByName(
        ingested.appended.select("change_uid", "central_seq", "status_uid"))
    shaken = handshake_tick(job, exported.outbox, centre, batch_size, missing_status, now)
    return CycleResult(shaken.outbox, ingested.appended, ingested.runs, ingested.audit, envelopes,
                       exported.updates, shaken.updates)


def write_replication_round(result: CycleResult, location: str, now: dt.datetime = DEFAULT_NOW) -> None:
    """Store a round: delivered envelopes, central appends with runs and audit, and both status steps."""
    tick = store.tick_name(now)
    store.store_statuses(result.export_updates, location, tick, store.EXPORT_STEP)
    store.store_statuses(result.handshake_updates, location, tick, store.HANDSHAKE_STEP)
    store.store_tick({"envelopes": result.envelopes, "appended": result.appended, "audit": result.audit,
                      "runs": result.runs}, location, tick, last=("runs",))


def run_replication_round(job: Job, batch_size: int = N, missing_status: int = 1) -> None:
    """Run and store the whole round of ``job.now`` in ``job.state``, after the ticks stored there.

    Run again at the same time, it replaces what it stored.
    """
    checkpoint_dir(job.spark)
    write_replication_round(replication_round(job, batch_size, missing_status, job.now), job.state, job.now)


def replication_cycle(spark: SparkSession, folder: str, batch_size: int = N, missing_status: int = 1,
                      now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Every outbox change's status after one full replication round."""
    checkpoint_dir(spark)
    result = replication_round(Job(spark, folder), batch_size, missing_status, now)
    return result.outbox.select("change_uid", "status_uid")
