"""Handshake jobs: reconcile in-flight changes between source and centre."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changerelay.functions.keys import stable_uid
from changerelay.operators import export as ex
from changerelay.operators import handshake as hs
from changerelay.operators import wire
from changerelay.operators.ingest import usable_id
from changerelay.plans import store
from changerelay.plans.context import DEFAULT_NOW, Job, tick_text
from changerelay.plans.export import claimed_batches
from changerelay.schemas import MARK_SENT, READY_TO_PROCESS, READY_TO_SEND
from changerelay.session import checkpoint_dir

N = ex.DEFAULT_BATCH_SIZE
M = hs.RESEND_MISSING


def pending_requests(job: Job, batch_size: int = N, outbox: DataFrame | None = None) -> DataFrame:
    """Each company's oldest N in-flight (code 9) changes, offered as 'ready to process'."""
    if outbox is None:
        claimed = claimed_batches(job, batch_size, MARK_SENT)
    else:
        claimed = ex.claim(ex.ready_changes(outbox, job.dim("branches"), job.codes, MARK_SENT), batch_size)
    ordered = ex.send_position(claimed)
    return ordered.select("company_id", "change_uid", job.codes.uid_lit(READY_TO_PROCESS).alias("status_uid"),
                          "pos", F.col("status_uid").alias("old_status_uid"))


def written_requests(job: Job, batch_size: int = N, outbox: DataFrame | None = None) -> DataFrame:
    """``pending_requests`` written once to the shared checkpoint folder.

    Answering reads the requests twice (to bound the central-log lookup, then
    to answer them); they are at most N per company, so writing them costs
    less than claiming from the outbox a second time.
    """
    checkpoint_dir(job.spark)
    return pending_requests(job, batch_size, outbox).checkpoint(eager=True)


def handshake_pending(spark: SparkSession, folder: str, batch_size: int = N) -> DataFrame:
    """Per company, the oldest N in-flight changes to ask the centre about."""
    return pending_requests(Job(spark, folder), batch_size).drop("old_status_uid")


def answers(job: Job, requests: DataFrame, inbox: DataFrame, missing_status: int = M,
            bounded: bool = False) -> DataFrame:
    """The centre's answer to each request; ``bounded`` requests are few enough to broadcast."""
    centre = hs.centre_state(inbox, requests, bounded=bounded)
    return hs.answer(requests, centre, job.codes, missing_status, bounded=bounded)


def handshake_reconcile(spark: SparkSession, folder: str, batch_size: int = N, missing_status: int = M) -> DataFrame:
    """The centre's answer to each pending request; missing changes go back to 'ready to send'."""
    job = Job(spark, folder)
    ans = answers(job, written_requests(job, batch_size), job.table("inbox_log"), missing_status,
                  job.claim_is_small(batch_size))
    return ans.select("change_uid", "status_uid", job.codes.code_of("status_uid").alias("status"))


def handshake_reconcile_as_written(spark: SparkSession, folder: str, batch_size: int = N) -> DataFrame:
    """The same answers with the original rule: missing changes answered 'ready to process'."""
    return handshake_reconcile(spark, folder, batch_size, hs.AS_WRITTEN_MISSING)


class HandshakeTick(NamedTuple):
    answers: DataFrame    # company_id, change_uid, old_status_uid, status_uid, status
    outbox: DataFrame     # the whole outbox with the answers stored
    requests: DataFrame   # request envelopes per company
    replies: DataFrame    # reply envelopes per company
    updates: DataFrame    # (change_uid, new_status_uid) of every answered change


def handshake_tick(job: Job, outbox: DataFrame | None, inbox: DataFrame, batch_size: int = N,
                   missing_status: int = M, now: dt.datetime = DEFAULT_NOW) -> HandshakeTick:
    """List in-flight changes, ask the centre, and store the answers, for every company.

    Without an ``outbox`` it is the job's own, of which only the in-flight changes are read until its result is.
    """
    req = written_requests(job, batch_size, outbox)
    ans = answers(job, req, inbox, missing_status, job.claim_is_small(batch_size))
    result = ans.select("company_id", "change_uid", "old_status_uid", "status_uid",
                        job.codes.code_of("status_uid").alias("status"))
    updates = ans.select("change_uid", F.col("status_uid").alias("new_status_uid"))
    whole = ex.with_outbox_columns(job.table("outbox")) if outbox is None else outbox
    new_outbox = ex.apply_status_updates(whole, updates, job.claim_bound(batch_size))
    requests = hs.requests_json(req, ["company_id"]).withColumn("batch_id", request_id(now))
    replies = hs.replies_json(ans, ["company_id"]).withColumn("batch_id", request_id(now))
    return HandshakeTick(result, new_outbox, requests, replies, updates)


def request_id(now: dt.datetime) -> Column:
    """The id of a company's request batch, and of the reply to it."""
    return stable_uid(F.lit("handshake"), F.lit(tick_text(now)), F.col("company_id"))


def write_handshake_tick(tick: HandshakeTick, location: str, now: dt.datetime = DEFAULT_NOW) -> None:
    """Store a handshake tick: request and reply envelopes per company, and the answered statuses."""
    store.store_tick({
        "requests": tick.requests.select("company_id", "batch_id", "items", "payload"),
        "replies": tick.replies.select("company_id", "batch_id", "items", "payload"),
    }, location, store.tick_name(now))
    store.store_statuses(tick.updates, location, store.tick_name(now), store.HANDSHAKE_STEP)


def run_handshake_tick(job: Job, batch_size: int = N, missing_status: int = M) -> None:
    """Run and store the handshake of ``job.now`` in ``job.state``, after the ticks stored there."""
    write_handshake_tick(handshake_tick(job, None, job.table("inbox_log"), batch_size, missing_status, job.now), job.state, job.now)


def handshake_round(spark: SparkSession, folder: str, batch_size: int = N, missing_status: int = M) -> DataFrame:
    """One handshake tick for every company: the answer stored for each asked-about change."""
    job = Job(spark, folder)
    outbox = ex.with_outbox_columns(job.table("outbox"))
    return handshake_tick(job, outbox, job.table("inbox_log"), batch_size, missing_status).answers


def handshake_apply(spark: SparkSession, folder: str, batch_size: int = N, missing_status: int = M) -> DataFrame:
    """Outbox statuses after storing one handshake tick's answers."""
    job = Job(spark, folder)
    outbox = ex.with_outbox_columns(job.table("outbox"))
    tick = handshake_tick(job, outbox, job.table("inbox_log"), batch_size, missing_status)
    return tick.outbox.select("change_uid", "status_uid")


def ack_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Handshake requests and replies shredded into (change id, status id) rows."""
    job = Job(spark, folder)
    return wire.decode_acks(job.table("ack_envelopes"), ["direction"]).select(
        "batch_id", "direction", "pos", "change_uid", "status_uid")


def ack_encode(spark: SparkSession, folder: str, batch_size: int = N, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Each company's pending requests as one JSON request batch."""
    job = Job(spark, folder)
    requests = hs.requests_json(pending_requests(job, batch_size), ["company_id"]).withColumn("batch_id", request_id(now))
    return requests.select("company_id", "batch_id", "items", "payload")


def request_rows(job: Job, acks: DataFrame, direction: str) -> DataFrame:
    rows = wire.decode_acks(acks, ["direction", "received_at", "company_id"])
    return rows.where((F.col("direction") == direction) & usable_id(F.col("change_uid")))


def centre_answers(job: Job, acks: DataFrame, inbox: DataFrame, missing_status: int = M) -> DataFrame:
    """The centre's answer to every received request row (unknown ids answered too)."""
    req = request_rows(job, acks, "request")
    return answers(job, req, inbox, missing_status, bounded=False)


def handshake_answer(spark: SparkSession, folder: str, missing_status: int = M) -> DataFrame:
    """The centre's side of the handshake: answer every received request batch."""
    job = Job(spark, folder)
    ans = centre_answers(job, job.table("ack_envelopes"), job.table("inbox_log"), missing_status)
    return ans.select("batch_id", "pos", "change_uid", "status_uid")


def reply_envelopes(answered: DataFrame) -> DataFrame:
    """One camelCase reply envelope per answered request batch."""
    return hs.replies_json(answered, ["batch_id", "company_id"])


def winning_replies(job: Job, acks: DataFrame) -> DataFrame:
    """Per id, the status of its last reply row by (received_at, batch_id, pos)."""
    rows = request_rows(job, acks, "reply")
    return rows.groupBy("change_uid").agg(
        F.max_by("status_uid", F.struct("received_at", "batch_id", "pos")).alias("new_status_uid"))


def store_replies(job: Job, acks: DataFrame) -> None:
    """Store the winning replies as the statuses of their changes, in the tick of ``job.now``."""
    store.store_statuses(winning_replies(job, acks), job.state, store.tick_name(job.now), store.REPLY_STEP)


def handshake_apply_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Outbox changes named by received replies, with their stored and winning statuses."""
    job = Job(spark, folder)
    win = winning_replies(job, job.table("ack_envelopes"))
    outbox = job.table("outbox").select("change_uid", F.col("status_uid").alias("old_status_uid"))
    return outbox.join(win, "change_uid", "inner").select(
        "change_uid", "old_status_uid", F.col("new_status_uid").alias("status_uid"))


def lost_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes the source holds at 5 or 9 that the centre never received."""
    job = Job(spark, folder)
    outbox = job.table("outbox")
    inflight = outbox.where(job.codes.has("status_uid", READY_TO_PROCESS) | job.codes.has("status_uid", MARK_SENT))
    missing = inflight.join(job.table("inbox_log").select("change_uid"), "change_uid", "left_anti")
    with_company = missing.join(job.dim("branches").select("branch_uid", "company_id"), "branch_uid", "left")
    return with_company.select("company_id", "change_uid", job.codes.code_of("status_uid").alias("status"),
                               "create_date", "origin_seq")


def repair_updates(job: Job, outbox: DataFrame, inbox: DataFrame) -> DataFrame:
    """(change_uid, new_status_uid): stranded changes (code 5, absent at the centre) back at code 1."""
    return (outbox.where(job.codes.has("status_uid", READY_TO_PROCESS)).select("change_uid")
            .join(inbox.select("change_uid"), "change_uid", "left_anti")
            .select("change_uid", job.codes.uid_lit(READY_TO_SEND).alias("new_status_uid")))


def repaired_outbox(job: Job, outbox: DataFrame, inbox: DataFrame) -> DataFrame:
    """The outbox with stranded changes back at 'ready to send'; running it twice equals once."""
    return ex.apply_status_updates(outbox, repair_updates(job, outbox, inbox))


def lost_change_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Outbox statuses after sending stranded changes again."""
    job = Job(spark, folder)
    outbox = ex.with_outbox_columns(job.table("outbox"))
    return repaired_outbox(job, outbox, job.table("inbox_log")).select("change_uid", "status_uid")
