"""Catching up after an outage: whole replication rounds, one after another, until nothing moves any more.

The changes that wait to be sent or are in flight are written once, as the only part of the outbox that can move. Each
pass takes what the pass before left of them: it sends all that are ready, the centre ingests the batches, and every change in
flight is then answered from the updated centre. Lost changes become ready again and leave in the next pass.

Every pass is stored as a tick of its own, and a row in ``passes`` says that it is complete. A job that was stopped goes on
after the last complete pass, and redoes the one it was in.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changerelay.operators import export as ex
from changerelay.operators import wire
from changerelay.operators.runs import latest_open_run
from changerelay.plans import store
from changerelay.plans.context import DEFAULT_NOW, Job, now_lit
from changerelay.plans.handshake import answers
from changerelay.plans.ingest import ingest_tick, write_ingest_tick
from changerelay.schemas import CHANGE_SCHEMA, MARK_SENT, PROCESSED, READY_TO_SEND
from changerelay.session import checkpoint_dir, scratch_location
from changerelay.sources import inbox as inbox_io
from changerelay.sources.partitioned import overwrite_partition, read_partitioned
from changerelay.sources.tables import BROADCAST_ROW_LIMIT, bounded_broadcast

N = ex.DEFAULT_BATCH_SIZE
MOVING_SCHEMA = T.StructType([*CHANGE_SCHEMA.fields, T.StructField("company_id", T.IntegerType()), T.StructField("tick", T.StringType())])
PASS_SCHEMA = T.StructType([T.StructField("number", T.IntegerType()), T.StructField("changed", T.LongType()), T.StructField("tick", T.StringType())])


def pass_name(series: str, number: int) -> str:
    """The tick label of a pass: after the tick that its series is named for, before any later one."""
    return f"{series}-{number:06d}"


def _complete(job: Job, series: str, number: int, changed: int) -> None:
    row = job.spark.createDataFrame([(number, changed)], "number int, changed long")
    overwrite_partition(row, os.path.join(job.state, "passes"), "tick", pass_name(series, number))


def complete_passes(job: Job) -> DataFrame:
    return read_partitioned(job.spark, os.path.join(job.state, "passes"), PASS_SCHEMA)


def left_moving(job: Job, tick: str) -> DataFrame:
    """The changes that the pass of this label left ready or in flight."""
    return read_partitioned(job.spark, os.path.join(job.state, "moving"), MOVING_SCHEMA).where(F.col("tick") == tick).drop("tick")


def last_pass(job: Job, series: str) -> tuple[int, int] | None:
    """Number of the last complete pass of a series and how many statuses it changed; None if there is none."""
    row = complete_passes(job).where(F.col("tick").startswith(series + "-")).orderBy(F.desc("number")).first()
    return None if row is None else (row["number"], row["changed"])


def send_all(job: Job, ready: DataFrame, tick: str, batch_size: int) -> DataFrame:
    """Cuts all ready changes into batches, delivers them to the centre's inbox and audits them; returns their ids with ``superseded``.

    Batches are cut by the few columns that decide them; the whole rows are joined to the result once.
    """
    deciding = ready.select("change_uid", "company_id", "create_date", "origin_seq", "table_uid", "primary_key")
    flagged = (ex.superseded_flag(ex.batch_numbers(deciding, batch_size), ["company_id", "batch_no"])
               .select("change_uid", "batch_no", "superseded").checkpoint(eager=True))
    batch = ex.send_position(ready.join(ex.survivors(flagged), "change_uid"), ["company_id", "batch_no"])
    padded = [F.lpad(F.col(c).cast("string"), 10, "0") for c in ("company_id", "batch_no")]
    envelopes = wire.encode_changes(batch, ["company_id", "batch_no"]).withColumns({"batch_id": F.concat_ws("-", F.lit(tick), *padded), "received_at": now_lit(job.now)})
    inbox_io.deliver(envelopes, os.path.join(job.state, "inbox"), tick)
    runs = latest_open_run(job.table("tracking_runs"), job.dim("interfaces"), job.type_codes, job.run_codes)
    store.store_tick({"export_audit": ex.export_audit(batch, runs, now_lit(job.now), tick)}, job.state, tick)
    return flagged


def run_pass(job: Job, series: str, number: int, batch_size: int = N) -> int:
    """Runs and stores one pass over what the pass before left; returns how many changes have another status than before."""
    tick, log = pass_name(series, number), job.tables.table("inbox_log")
    moving = left_moving(job, pass_name(series, number - 1))
    ready = moving.where(job.codes.has("status_uid", READY_TO_SEND))
    in_flight, replaced = moving.where(job.codes.has("status_uid", MARK_SENT)).select("change_uid"), None
    if not ready.isEmpty():
        flagged = send_all(job, ready, tick, batch_size)
        centre = store.current_central_log(job.spark, log, job.state, tick)
        write_ingest_tick(ingest_tick(job, inbox_io.received_envelopes(job.spark, os.path.join(job.state, "inbox"), tick), centre, job.now), job.state, job.now, tick)
        in_flight = in_flight.unionAll(ex.survivors(flagged).select("change_uid"))
        replaced = flagged.where("superseded").select("change_uid", job.codes.uid_lit(PROCESSED).alias("new_uid"))
    asked = in_flight.checkpoint(eager=True)
    centre = store.current_central_log(job.spark, log, job.state, pass_name(series, number + 1))
    new = answers(job, asked, centre, READY_TO_SEND, bounded=asked.count() <= BROADCAST_ROW_LIMIT).select("change_uid", F.col("status_uid").alias("new_uid"))
    after = (moving.select("change_uid", "status_uid").join(new if replaced is None else new.unionAll(replaced), "change_uid", "left")
             .withColumn("new_uid", F.coalesce("new_uid", "status_uid")).checkpoint(eager=True))
    changed = after.where("new_uid != status_uid")
    store.store_statuses(changed.select("change_uid", F.col("new_uid").alias("new_status_uid")), job.state, tick, store.HANDSHAKE_STEP)
    left = after.select("change_uid", F.col("new_uid").alias("status_uid")).where(job.codes.has("status_uid", READY_TO_SEND) | job.codes.has("status_uid", MARK_SENT))
    store.store_tick({"moving": moving.drop("status_uid").join(bounded_broadcast(left, BROADCAST_ROW_LIMIT), "change_uid")}, job.state, tick)
    count = changed.count()
    _complete(job, series, number, count)
    return count


def run_series(job: Job, series: str, start: DataFrame, batch_size: int = N) -> int:
    """Runs passes over the changes ``start`` (with ``company_id``) until one changes nothing; returns their number.

    A series that was stopped goes on after its last complete pass; a complete one stays as it is.
    """
    checkpoint_dir(job.spark)
    done = last_pass(job, series)
    if done is None:
        store.store_tick({"moving": start}, job.state, pass_name(series, 0))
        _complete(job, series, 0, -1)
        done = (0, -1)
    number, changed = done
    while changed:
        number += 1
        changed = run_pass(job, series, number, batch_size)
    return number


def run_catch_up(job: Job, batch_size: int = N) -> int:
    """Replicates at ``job.now`` until a pass leaves every status as it found it, then writes the outbox anew (``outbox`` in ``job.state``).

    Returns the number of passes. Run again at the same time, it goes on where it was stopped; once complete, it changes nothing.
    """
    series = store.tick_name(job.now)
    number = run_series(job, series, ex.company_scope(ex.with_outbox_columns(job.changes_at(READY_TO_SEND, MARK_SENT)), job.dim("branches")), batch_size)
    whole = store.current_outbox(job.spark, job.tables.table("outbox"), job.state, pass_name(series, number + 1))
    store.store_tick({"outbox": whole}, job.state, series)
    return number


def replication_catch_up(spark: SparkSession, folder: str, batch_size: int = N, now: dt.datetime = DEFAULT_NOW, state: str | None = None) -> DataFrame:
    """Every outbox change after catching up: its final status and whether the centre has it."""
    job = Job(spark, folder, state or scratch_location(spark, "catch-up"), now)
    number = run_catch_up(job, batch_size)
    outbox = spark.read.parquet(f"{job.state}/outbox/tick={store.tick_name(now)}").select("change_uid", "status_uid")
    centre = store.current_central_log(spark, job.tables.table("inbox_log"), job.state, pass_name(store.tick_name(now), number + 1))
    held = centre.select("change_uid").distinct().withColumn("held", F.lit(True))
    return outbox.join(held, "change_uid", "left").select("change_uid", "status_uid", F.coalesce("held", F.lit(False)).alias("at_centre"))
