"""Monitoring jobs: backlog, status mix, run outcomes and source/centre agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changerelay.functions.keys import stable_uid
from changerelay.operators import export as ex
from changerelay.plans.context import Job
from changerelay.schemas import MARK_SENT, READY_TO_PROCESS, READY_TO_SEND, SENT
from changerelay.sources.partitioned import read_partitioned

N = ex.DEFAULT_BATCH_SIZE


def _with_company(job: Job, outbox: DataFrame) -> DataFrame:
    """Left join to the branches: company_id is NULL for an unknown or NULL branch."""
    return outbox.join(job.dim("branches").select("branch_uid", "company_id"), "branch_uid", "left")


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Outbox changes counted by company and status code (partial aggregation, skew-safe)."""
    job = Job(spark, folder)
    rows = _with_company(job, job.table("outbox").select("branch_uid", "status_uid", "is_delete"))
    return (rows.groupBy("company_id", job.codes.code_of("status_uid").alias("status"))
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.count(F.when(F.col("is_delete"), F.lit(1))).alias("deletes")))


def pending_backlog(spark: SparkSession, folder: str, batch_size: int = N) -> DataFrame:
    """Per company, the ready and in-flight backlog, its age, and the ticks needed to drain it."""
    job = Job(spark, folder)
    outbox = job.table("outbox").select("branch_uid", "status_uid", "create_date")
    ready = job.codes.has("status_uid", READY_TO_SEND)
    inflight = job.codes.has("status_uid", MARK_SENT)
    rows = _with_company(job, outbox.where(ready | inflight)).select(
        "company_id", "create_date", ready.alias("_ready"))
    agg = rows.groupBy("company_id").agg(
        F.count(F.when(F.col("_ready"), F.lit(1))).alias("ready"),
        F.count(F.when(~F.col("_ready"), F.lit(1))).alias("in_flight"),
        F.min(F.when(F.col("_ready"), F.col("create_date"))).alias("oldest_ready"),
        F.max(F.when(F.col("_ready"), F.col("create_date"))).alias("newest_ready"))
    ticks = F.when(F.col("company_id").isNotNull(),
                   F.ceil(F.col("ready") / F.lit(float(batch_size))).cast("long"))
    return agg.withColumn("ticks", ticks)


def run_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily run counts per company, interface type and run status."""
    job = Job(spark, folder)
    runs = job.table("tracking_runs")
    ifaces = job.dim("interfaces").select("interface_uid", "company_id", "interface_type_uid")
    j = runs.join(ifaces, "interface_uid", "left")
    has_error = F.col("error_message").rlike(r"\S")
    return (j.groupBy("company_id",
                      job.type_codes.code_of("interface_type_uid").alias("type_code"),
                      F.to_date("create_date").alias("day"),
                      job.run_codes.code_of("run_status_uid").alias("run_status"))
            .agg(F.count(F.lit(1)).alias("runs"), F.count(F.when(has_error, F.lit(1))).alias("with_error")))


def central_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Change ids the centre stored more than once."""
    job = Job(spark, folder)
    log = job.table("inbox_log").select("change_uid", "central_seq", "status_uid")
    coded = log.withColumn("status", job.codes.code_of("status_uid"))
    agg = coded.groupBy("change_uid").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("central_seq").alias("first_seq"),
        F.max("central_seq").alias("last_seq"),
        (F.countDistinct("status") + F.max(F.col("status").isNull().cast("int"))).cast("long").alias("statuses"),
        F.max_by("status", "central_seq").alias("last_status"))
    return agg.where(F.col("copies") > 1)


def delivery_state(job: Job) -> DataFrame:
    """Every outbox change with its source code and whether and how the centre holds it."""
    outbox = _with_company(job, job.table("outbox").select("change_uid", "branch_uid", "status_uid"))
    centre = (job.table("inbox_log").select("change_uid", "central_seq", "status_uid")
              .groupBy("change_uid")
              .agg(F.max_by("status_uid", "central_seq").alias("centre_uid")))
    j = outbox.join(centre.withColumn("_present", F.lit(True)), "change_uid", "left")
    return j.select("change_uid", "company_id",
                    job.codes.code_of("status_uid").alias("source_status"),
                    F.coalesce(F.col("_present"), F.lit(False)).alias("at_centre"),
                    job.codes.code_of("centre_uid").alias("centre_status"))


def delivery_status(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each outbox change reached the centre, and at which status."""
    return delivery_state(Job(spark, folder))


def delivery_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per company, how source statuses and central presence disagree."""
    job = Job(spark, folder)
    state = delivery_state(job)
    s = F.col("source_status")
    at = F.col("at_centre")
    per_company = state.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(s == MARK_SENT, 1)).alias("in_flight"),
        F.count(F.when((s == MARK_SENT) & at, 1)).alias("in_flight_at_centre"),
        F.count(F.when(s.isin(READY_TO_PROCESS, MARK_SENT) & ~at, 1)).alias("lost"),
        F.count(F.when((s == SENT) & ~at, 1)).alias("sent_missing"),
        F.count(F.when((s == READY_TO_SEND) & at, 1)).alias("resent_held"),
        F.lit(0).cast("long").alias("central_only"))
    central_only = (job.table("inbox_log").select("change_uid").distinct()
                    .join(job.table("outbox").select("change_uid"), "change_uid", "left_anti")
                    .agg(F.count(F.lit(1)).alias("n")))
    only_row = central_only.where(F.col("n") > 0).select(
        F.lit(None).cast("int").alias("company_id"),
        *[F.lit(0).cast("long").alias(c) for c in
          ["changes", "in_flight", "in_flight_at_centre", "lost", "sent_missing", "resent_held"]],
        F.col("n").cast("long").alias("central_only"))
    both = per_company.unionByName(only_row)
    metrics = ["changes", "in_flight", "in_flight_at_centre", "lost", "sent_missing", "resent_held", "central_only"]
    return both.groupBy("company_id").agg(*[F.sum(c).cast("long").alias(c) for c in metrics])


def seeded_status(status: DataFrame, code: int, status_uid: str, name: str) -> DataFrame:
    """The status lookup plus (status_uid, code, name) when no row carries ``code``."""
    candidate = status.sparkSession.createDataFrame([(status_uid, code, name)], "status_uid string, status int, name string")
    missing = candidate.join(status.select("status"), "status", "left_anti")
    return status.select("status_uid", "status", "name").unionByName(missing.select("status_uid", "status", "name"))


def seeded_label(status: DataFrame, labels: DataFrame, code: int, status_uid: str, language_uid: str,
                 name: str, description: str) -> DataFrame:
    """The status labels plus a label for the new status, only when the status was added."""
    label_uid = stable_uid(F.lit("status-label"), F.lit(status_uid), F.lit(language_uid))
    row = status.sparkSession.createDataFrame(
        [(status_uid, language_uid, name, description, code)],
        "status_uid string, language_uid string, name string, description string, status int")
    missing = row.join(status.select("status"), "status", "left_anti")
    return labels.unionByName(missing.select(label_uid.alias("label_uid"), "status_uid", "language_uid",
                                             "name", "description"))


def default_seed_uid(code: int) -> str:
    """The uid given to a seeded status when none is supplied (derived from its code)."""
    import hashlib

    h = hashlib.md5(f"status|{code}".encode()).hexdigest()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def status_seed(spark: SparkSession, folder: str, code: int = MARK_SENT, status_uid: str | None = None,
                name: str = "mark_sent") -> DataFrame:
    """The status lookup with the 'mark sent' status added only if its code is missing."""
    job = Job(spark, folder)
    return seeded_status(job.table("replication_status"), code, status_uid or default_seed_uid(code), name)


def write_status_seed(spark: SparkSession, folder: str, location: str, code: int = MARK_SENT,
                      status_uid: str | None = None, name: str = "mark_sent", language_uid: str | None = None,
                      label: str = "Mark Sent", description: str = "Claimed by an export, not yet acknowledged") -> None:
    """Write the seeded status table under ``location`` and, only when the status was added, append its label there.

    Labels already there stay, and a rerun adds none.
    """
    import os

    from changerelay.schemas import STATUS_LABEL_SCHEMA

    job = Job(spark, folder)
    status = job.table("replication_status")
    uid = status_uid or default_seed_uid(code)
    place = os.path.join(location, "status_label")
    seeded = seeded_status(status, code, uid, name)
    new_labels = seeded_label(status, spark.createDataFrame([], STATUS_LABEL_SCHEMA), code, uid,
                              language_uid or default_seed_uid(0), label, description)
    stored = read_partitioned(spark, place, STATUS_LABEL_SCHEMA).select("label_uid")
    seeded.write.mode("overwrite").parquet(os.path.join(location, "replication_status"))
    new_labels.join(stored, "label_uid", "left_anti").select(*STATUS_LABEL_SCHEMA.names).write.mode("append").parquet(place)
