"""Keeping the outbox small: moving out the changes that replication no longer needs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changerelay.operators.export import with_outbox_columns
from changerelay.operators.versions import KEY, keyed
from changerelay.plans import store
from changerelay.plans.context import Job
from changerelay.schemas import CHANGE_COLUMNS, CHANGE_SCHEMA, PROCESSED, SENT, SYNCHRONIZED
from changerelay.session import scratch_location
from changerelay.sources.partitioned import read_partitioned

ARCHIVE_SCHEMA = T.StructType([*CHANGE_SCHEMA.fields, T.StructField("reason", T.StringType()), T.StructField("tick", T.StringType())])


def settled_changes(ended: DataFrame, inbox: DataFrame) -> DataFrame:
    """The changes of ``ended`` that the centre has (``reason`` 'held'), or has something newer for ('replaced').

    Something newer is a change with the same natural key and a larger sequence number.
    """
    ids = inbox.select("change_uid").distinct()
    held = ended.join(ids, "change_uid", "left_semi").withColumn("reason", F.lit("held"))
    newest = keyed(inbox).groupBy(*KEY).agg(F.max("origin_seq").alias("newest_seq"))
    replaced = keyed(ended.join(ids, "change_uid", "left_anti")).join(newest, KEY).where("newest_seq > origin_seq").withColumn("reason", F.lit("replaced"))
    return held.select(*CHANGE_COLUMNS, "reason").unionByName(replaced.select(*CHANGE_COLUMNS, "reason"))


def archived_changes(spark: SparkSession, location: str) -> DataFrame:
    """Everything archived so far, with its tick."""
    return read_partitioned(spark, os.path.join(location, "archive"), ARCHIVE_SCHEMA)


def run_archive(job: Job) -> None:
    """Archives settled changes in ``job.state`` and then writes the outbox without them (``outbox`` there), in the tick of ``job.now``.

    The outbox is written from the archive as stored, so a change is always in one of them, also when the job is stopped in
    between and run again; changes that arrive meanwhile stay in the outbox. Changes archived by earlier ticks are left alone.
    """
    tick = store.tick_name(job.now)
    earlier = archived_changes(job.spark, job.state).where(F.col("tick") < tick).select("change_uid")
    ended = with_outbox_columns(job.changes_at(SENT, SYNCHRONIZED, PROCESSED)).join(earlier, "change_uid", "left_anti")
    store.store_tick({"archive": settled_changes(ended, job.table("inbox_log"))}, job.state, tick)
    gone = archived_changes(job.spark, job.state).where(F.col("tick") <= tick).select("change_uid")
    store.store_tick({"outbox": job.table("outbox").join(gone, "change_uid", "left_anti")}, job.state, tick)


def outbox_archive(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The changes that leave the outbox, and why they may."""
    job = Job(spark, folder, state or scratch_location(spark, "archive"))
    run_archive(job)
    return archived_changes(spark, job.state).where(F.col("tick") == store.tick_name(job.now)).select(*CHANGE_COLUMNS, "reason")
