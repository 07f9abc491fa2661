"""Delays: how long changes take to reach the centre, and when links were down."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changerelay.operators.percentiles import percentiles
from changerelay.operators.running import running
from changerelay.plans.context import Job

_NEVER = "9999-12-31 00:00:00"


def microseconds(interval: Column) -> Column:
    """The length of a day-time interval, whatever time zone the session is in."""
    days, hours, minutes, seconds = (F.extract(F.lit(part), interval) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    return (((days * 24 + hours) * 60 + minutes).cast("long") * 60_000_000 + (seconds * 1_000_000).cast("long")).cast("long")


def replication_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per company and day of change: how many changes were made and arrived, and how long that took (seconds).

    The median and the 95th percentile are times that occur. A company has very many changes a day, so they are found without sorting them.
    """
    job = Job(spark, folder)
    changes = job.table("outbox").select("change_uid", "branch_uid", "create_date").join(job.dim("branches").select("branch_uid", "company_id"), "branch_uid", "left")
    arrived = job.table("inbox_log").groupBy("change_uid").agg(F.min("received_at").alias("arrived_at"))
    rows = changes.join(arrived, "change_uid", "left").select(
        F.struct("company_id", F.to_date("create_date").alias("day")).alias("group"), "arrived_at", microseconds(F.col("arrived_at") - F.col("create_date")).alias("lag"))
    totals = rows.groupBy("group").agg(F.count(F.lit(1)).alias("changes"), F.count("arrived_at").alias("arrived"), F.max("lag").alias("max_s"))
    out = totals.join(percentiles(rows, "group", "lag", {"median_s": 50, "p95_s": 95}), "group", "left")
    return out.select("group.company_id", "group.day", "changes", "arrived", *[(F.col(c) / 1e6).alias(c) for c in ("median_s", "p95_s", "max_s")])


def outages(telemetry: DataFrame) -> DataFrame:
    """The unbroken runs of failed probes of each link: ``first_seq``, ``start_ts``, ``end_ts`` (of the next good probe) and ``failed``.

    All probes between two good ones have the same number of good probes before them, which names the run.
    """
    works = F.coalesce(F.col("ok") & (F.col("seconds") > 0.001) & (F.col("bytes") > 0), F.lit(False))
    probes = telemetry.where("kind = 'probe'").dropDuplicates(["seq"]).select("link_id", "seq", "ts", works.alias("works"))
    counted = running(probes, ["link_id"], ["seq"], sums={"good": F.col("works").cast("long")})
    run, failed = (F.col("good") - F.col("works").cast("long")).alias("run"), F.when(~F.col("works"), F.col("seq"))
    return counted.groupBy("link_id", run).agg(F.min(failed).alias("first_seq"), F.min_by("ts", failed).alias("start_ts"), F.count(failed).alias("failed"),
                                               F.max(F.when(F.col("works"), F.col("ts"))).alias("end_ts")).where("failed > 0").drop("run")


def link_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Each link's outages, and how many changes its company made meanwhile.

    The changes before the start and before the end are read off one running total for each company, in which the outages'
    ends take their places among the changes.
    """
    job = Job(spark, folder)
    found = outages(job.table("link_telemetry")).join(job.dim("link_settings").select("link_id", "company_id"), "link_id", "left").checkpoint(eager=True)
    made = job.table("outbox").select("branch_uid", F.col("create_date").alias("at")).where("at is not null").join(job.dim("branches").select("branch_uid", "company_id"), "branch_uid") \
        .groupBy("company_id", "at").agg(F.count(F.lit(1)).alias("n"))
    ends = F.array(F.struct(F.col("start_ts").alias("at"), F.lit(-1).alias("side")), F.struct(F.coalesce("end_ts", F.lit(_NEVER).cast("timestamp_ntz")).alias("at"), F.lit(1).alias("side")))
    marks = found.where("company_id is not null and (end_ts is null or end_ts > start_ts)").select("company_id", "link_id", "first_seq", F.inline(ends))
    # At the same moment marks come first, so that a change at the start counts and one at the end doesn't.
    line = marks.select("company_id", "at", "side", "link_id", "first_seq", F.lit(0).cast("long").alias("n")) \
        .unionByName(made.select("company_id", "at", F.lit(2).alias("side"), F.lit(0).cast("long").alias("link_id"), F.lit(0).cast("long").alias("first_seq"), "n"))
    so_far = running(line, ["company_id"], ["at", "side", "link_id", "first_seq"], sums={"made": F.col("n")}).where("side < 2")
    counts = so_far.groupBy("link_id", "first_seq").agg(F.sum(F.col("side") * F.col("made")).alias("changes"))
    return found.join(counts, ["link_id", "first_seq"], "left").select("link_id", "company_id", "first_seq", "start_ts", "end_ts", "failed", F.coalesce("changes", F.lit(0)).cast("long").alias("changes"))
