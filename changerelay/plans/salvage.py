"""Rescuing the good changes of received batches that ingest drops whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changerelay.functions.json_text import intact_part
from changerelay.operators import ingest as ing
from changerelay.operators import wire
from changerelay.plans import store
from changerelay.plans.context import Job
from changerelay.plans.ingest import APPENDED_COLUMNS, last_central_seq, written_outcomes
from changerelay.schemas import CHANGE_COLUMNS
from changerelay.session import ship_package


def salvaged(job: Job, envelopes: DataFrame, inbox: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The changes worth rescuing, and what stays unusable (``batch_id``, ``pos``, ``reason``).

    Batches with a bad value give all their other changes. Batches that break off give the changes before the break. Changes that
    the centre has, or gets from a batch that ingest accepts, are left out; of repeated ids the first stays.
    """
    ship_package(job.spark)
    outcomes = written_outcomes(wire.dedupe_envelopes(envelopes))
    batch = ["batch_id", "received_at"]
    broken = wire.keep_where(outcomes, F.col("error_id") == ing.INVALID_JSON).select(*batch, intact_part("payload").alias("intact")) \
        .select(*batch, wire.decoded_changes(F.col("intact")).alias("items")).checkpoint(eager=True)
    failed = wire.keep_where(outcomes, F.col("error_id") == ing.FAILED).select(*batch, "items")
    found = wire.shred(broken.unionByName(failed), batch, F.col("items")).checkpoint(eager=True)
    usable = ing.usable_id(F.col("change_uid"))
    held = inbox.select("change_uid").unionByName(ing.accepted_rows(outcomes).select("change_uid"))
    rescued = ing.new_rows(found.where(usable & F.col("bad_field").isNull()), held, job.codes)

    reason = F.when(F.col("bad_field").isNotNull(), F.concat(F.lit("Conversion failed for "), "bad_field")).otherwise("No usable id")
    after = F.coalesce(F.size("items"), F.lit(0))
    breaks = broken.select("batch_id", (F.greatest(after, F.lit(0)) + 1).alias("pos"), F.lit(ing.INVALID_JSON_MESSAGE).alias("reason"))
    return rescued, found.where(~usable | F.col("bad_field").isNotNull()).select("batch_id", "pos", reason.alias("reason")).unionByName(breaks)


def run_batch_salvage(job: Job) -> None:
    """Appends the rescued changes to the central log in ``job.state`` and stores what stays unusable (``unsalvaged``).

    It follows the ingest of its tick, whose rows it sees. Run again, it replaces its own rows only.
    """
    label = f"{store.tick_name(job.now)}-salvage"
    inbox = store.current_central_log(job.spark, job.tables.table("inbox_log"), job.state, label)
    rescued, unusable = salvaged(job, job.table("export_envelopes"), inbox)
    numbered = ing.resequence(rescued.checkpoint(eager=True), last_central_seq(inbox)).select(*APPENDED_COLUMNS)
    store.store_tick({"unsalvaged": unusable, "appended": numbered}, job.state, label)


def batch_salvage(spark: SparkSession, folder: str) -> DataFrame:
    """The good changes of failed and broken batches that the centre lacks."""
    job = Job(spark, folder)
    return salvaged(job, job.table("export_envelopes"), job.table("inbox_log"))[0].select("batch_id", "pos", *CHANGE_COLUMNS)
