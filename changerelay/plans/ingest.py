"""Ingest jobs at the centre: received change batches into the central log."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changerelay.functions import wire as W
from changerelay.functions.keys import nil_to_null as _nil_to_null
from changerelay.operators import ingest as ing
from changerelay.operators import wire
from changerelay.operators.runs import sync_interface as _sync_interface
from changerelay.plans import store
from changerelay.plans.context import DEFAULT_NOW, Job, now_lit
from changerelay.schemas import CHANGE_COLUMNS
from changerelay.session import checkpoint_dir

APPENDED_COLUMNS = ["change_uid", "central_seq"] + CHANGE_COLUMNS[1:] + ["received_at"]


def _envelopes(job: Job) -> DataFrame:
    return wire.dedupe_envelopes(job.table("export_envelopes"))


def payload_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Each received batch marked valid (one JSON object or array) or not."""
    env = wire.validate_payloads(_envelopes(Job(spark, folder)))
    return env.select("batch_id", "company_id", "received_at", "is_valid")


def batch_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed change rows of every valid batch, with the first value that failed to convert."""
    return wire.decode_changes(_envelopes(Job(spark, folder)))


def nil_id_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded rows whose change id is usable (neither NULL nor nil)."""
    rows = wire.decode_changes(_envelopes(Job(spark, folder)))
    return rows.where(ing.usable_id(F.col("change_uid"))).select("batch_id", "pos", "change_uid")


def nil_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded rows with nil turned into NULL in the secondary-branch and station columns."""
    rows = wire.decode_changes(_envelopes(Job(spark, folder)))
    return rows.select("batch_id", "pos", "change_uid", "logical_branch_uid",
                       _nil_to_null("secondary_branch_uid").alias("secondary_branch_uid"),
                       _nil_to_null("station_uid").alias("station_uid"))


def empty_batch_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Valid batches that carry at least one element, with their element count."""
    env = wire.validate_payloads(_envelopes(Job(spark, folder))).where(F.col("is_valid"))
    counted = env.select("batch_id", "company_id", F.size(W.payload_elements(F.col("payload"))).alias("items"))
    return counted.where(F.col("items") > 0).withColumn("items", F.col("items").cast("int"))


def ingest_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Each batch's result as a whole: invalid JSON (0), accepted (1) or failed (2)."""
    out = ing.batch_outcomes(_envelopes(Job(spark, folder)))
    return out.select("batch_id", "company_id", "error_id", "run_status", "error_message")


def batch_header(spark: SparkSession, folder: str) -> DataFrame:
    """Branch and station of each logged batch, from its first usable row."""
    out = ing.batch_outcomes(_envelopes(Job(spark, folder)))
    logged = wire.keep_where(out, F.col("error_id").isin(ing.ACCEPTED, ing.FAILED))
    return logged.select("batch_id", "branch_uid", "station_uid")


class IngestTick(NamedTuple):
    appended: DataFrame   # rows appended to the central log
    runs: DataFrame       # one run row per batch of valid JSON
    audit: DataFrame      # one audit row per usable row of accepted batches
    outcomes: DataFrame   # one outcome row per batch
    quarantine: DataFrame  # envelopes whose payload is not valid JSON


def last_central_seq(inbox: DataFrame) -> int:
    """The centre's last insert number (0 for an empty log); one scalar to the driver."""
    value = inbox.agg(F.max("central_seq")).first()[0]
    return int(value) if value is not None else 0


def ingest_tick(job: Job, envelopes: DataFrame, inbox: DataFrame, now: dt.datetime = DEFAULT_NOW,
                last_seq: int | None = None) -> IngestTick:
    """Validate, decode and insert ``envelopes`` against ``inbox``; every batch succeeds or fails whole."""
    outcomes = written_outcomes(wire.dedupe_envelopes(envelopes))
    accepted = ing.accepted_rows(outcomes, ["received_at", "company_id"])
    appended = numbered_rows(job, accepted, inbox, last_seq)
    sync = _sync_interface(job.dim("interfaces"), job.type_codes)
    runs = ing.run_log(outcomes, sync, job.run_codes, now_lit(now))
    audit = ing.audit(accepted, job.codes, now_lit(now))
    outcome_rows = outcomes.select("batch_id", "company_id", "error_id", "run_status", "error_message")
    invalid = outcomes.where(~F.col("is_valid")).select(*envelopes.columns)
    return IngestTick(appended, runs, audit, outcome_rows, invalid)


def written_outcomes(envelopes: DataFrame) -> DataFrame:
    """``batch_outcomes`` written once to the shared checkpoint folder, so that no payload is decoded twice.

    Only invalid payloads are kept beside the decoded items.
    """
    checkpoint_dir(envelopes.sparkSession)
    return ing.batch_outcomes(envelopes).withColumn("payload", F.when(~F.col("is_valid"), F.col("payload"))).checkpoint(eager=True)


def numbered_rows(job: Job, accepted: DataFrame, inbox: DataFrame, last_seq: int | None = None) -> DataFrame:
    """The rows of ``accepted`` that ``inbox`` lacks, with their insert numbers.

    They are numbered by their places alone, so that the whole rows are shuffled once.
    """
    if last_seq is None:
        last_seq = last_central_seq(inbox)
    places = ing.resequence(ing.new_places(accepted, inbox).checkpoint(eager=True), last_seq)
    return ing.rows_at(accepted, places, job.codes, ("central_seq",)).select(*APPENDED_COLUMNS)


def write_ingest_tick(tick: IngestTick, location: str, now: dt.datetime = DEFAULT_NOW, label: str | None = None) -> None:
    """Store an ingest tick; run rows are written last, so a batch counts as ingested once its run exists."""
    store.store_tick({"appended": tick.appended, "audit": tick.audit, "outcomes": tick.outcomes,
                      "quarantine": tick.quarantine, "runs": tick.runs},
                     location, label or store.tick_name(now), last=("runs",))


def run_ingest_tick(job: Job, envelopes: DataFrame) -> None:
    """Ingest ``envelopes`` at ``job.now`` and store the results in ``job.state``, after the ticks stored there."""
    write_ingest_tick(ingest_tick(job, envelopes, job.table("inbox_log"), job.now), job.state, job.now)


def _appended(spark, folder) -> DataFrame:
    job = Job(spark, folder)
    accepted = ing.accepted_rows(written_outcomes(_envelopes(job)), ["received_at"])
    return numbered_rows(job, accepted, job.table("inbox_log"))


def ingest_new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Usable changes of accepted batches that the centre does not hold yet (first occurrence)."""
    job = Job(spark, folder)
    accepted = ing.accepted_rows(written_outcomes(_envelopes(job)), ["received_at"])
    fresh = ing.new_rows(accepted, job.table("inbox_log"), job.codes)
    return fresh.select(*CHANGE_COLUMNS, "batch_id", "pos")


def ingest_resequence(spark: SparkSession, folder: str) -> DataFrame:
    """The central insert number of every newly inserted change."""
    return _appended(spark, folder).select("change_uid", "central_seq")


def ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the ingest job appends to the central log."""
    return _appended(spark, folder)


def ingest_run_log(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """One run-log row per batch of valid JSON (the ``runs`` part of an ingest tick)."""
    job = Job(spark, folder)
    sync = _sync_interface(job.dim("interfaces"), job.type_codes)
    return ing.run_log(ing.batch_outcomes(_envelopes(job)), sync, job.run_codes, now_lit(now))


def ingest_audit(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """One audit row per usable row of each accepted batch (the ``audit`` part of an ingest tick)."""
    job = Job(spark, folder)
    accepted = ing.accepted_rows(ing.batch_outcomes(_envelopes(job)), ["received_at", "company_id"])
    return ing.audit(accepted, job.codes, now_lit(now))


def ingest_replay_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per received batch, how many usable rows were new, already held by the centre, or repeats."""
    job = Job(spark, folder)
    return ing.replay_counts(ing.batch_outcomes(_envelopes(job)), job.table("inbox_log"))
