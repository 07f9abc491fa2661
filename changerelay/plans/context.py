"""Shared state of one job: the tables of a folder and the hoisted lookups."""

from __future__ import annotations

import datetime as dt
import os
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from changerelay.operators.lookups import interface_type_codes, run_status_codes, status_codes
from changerelay.plans import store
from changerelay.sources.tables import BROADCAST_ROW_LIMIT, Tables

# The tick time used when a job is given none, so that reruns reproduce the
# same ids, run rows and audit rows.
DEFAULT_NOW = dt.datetime(2025, 6, 1, 0, 0, 0)


def tick_text(now: dt.datetime) -> str:
    """The text form of a tick time, used inside deterministic ids."""
    return now.strftime("%Y-%m-%d %H:%M:%S.%f")


def now_lit(now: dt.datetime) -> Column:
    """The tick time as written, whatever time zone the driver or the session is in."""
    return F.lit(tick_text(now)).cast("timestamp_ntz")


class Job:
    """Tables and lookups of one folder, loaded lazily and once.

    ``state`` names the folder where ticks store their outputs.  With it, the
    outbox and the central log are read as the ticks before ``now`` left them,
    so each tick goes on from the last one, and a retried tick starts from what
    its first attempt saw.
    """

    def __init__(self, spark: SparkSession, folder: str, state: str | None = None, now: dt.datetime = DEFAULT_NOW):
        self.spark = spark
        self.folder = folder
        self.state = state
        self.now = now
        self.tables = Tables(spark, folder)

    def table(self, name: str):
        table = self.tables.table(name)
        if self.state is not None and name == "outbox":
            table = store.written_outbox(self.spark, table, self.state)
            return store.current_outbox(self.spark, table, self.state, store.tick_name(self.now))
        if self.state is not None and name == "inbox_log":
            return store.current_central_log(self.spark, table, self.state, store.tick_name(self.now))
        return table

    def changes_at(self, *statuses: int):
        """The outbox changes that are now at one of these status codes; the filter reaches the scan."""
        def at(column: Column) -> Column:
            return F.lit(False) if not statuses else reduce(or_, [self.codes.has(column, s) for s in statuses])

        outbox = self.tables.table("outbox")
        if self.state is None:
            return outbox.where(at(F.col("status_uid")))
        outbox = store.written_outbox(self.spark, outbox, self.state)
        return store.changes_at(self.spark, outbox, self.state, at, store.tick_name(self.now))

    def dim(self, name: str):
        return self.tables.dim(name)

    @cached_property
    def codes(self):
        return status_codes(self.tables)

    @cached_property
    def run_codes(self):
        return run_status_codes(self.tables)

    @cached_property
    def type_codes(self):
        return interface_type_codes(self.tables)

    def claim_bound(self, batch_size: int) -> int:
        """Upper bound on rows claimed in one tick: batch size times companies."""
        return max(batch_size, 0) * max(self.tables.company_count(), 1)

    def claim_is_small(self, batch_size: int) -> bool:
        """Whether one tick's claim can be broadcast, whatever the size of the outbox."""
        return self.claim_bound(batch_size) <= BROADCAST_ROW_LIMIT


def sql_path(name: str) -> str:
    """The oracle SQL file of a job: beside its code in ``plans/`` or ``streaming/``."""
    here = os.path.dirname(__file__)
    for folder in (here, os.path.join(os.path.dirname(here), "streaming")):
        path = os.path.join(folder, f"{name}.sql")
        if os.path.exists(path):
            return path
    return os.path.join(here, f"{name}.sql")


def read_sql(name: str) -> str:
    with open(sql_path(name), encoding="utf-8") as fh:
        return fh.read()
