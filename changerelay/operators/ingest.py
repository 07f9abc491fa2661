"""Ingest at the centre: validate, decode and insert change batches, all or nothing.

The unit of success is the received batch, which arrives as one envelope row,
so every per-batch decision (invalid JSON, a bad value, a usable id, the
header row) is made on that row with array functions and needs no shuffle.
Only the insert itself meets the central log, which is first reduced to the
received ids; nothing but its ``change_uid`` is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changerelay.functions.keys import is_nil, nil_to_null, stable_uid
from changerelay.operators import wire
from changerelay.schemas import CHANGE_COLUMNS, READY_TO_PROCESS, RUN_FAILED, RUN_NO_DATA, RUN_SUCCESS
from changerelay.session import checkpoint_dir
from changerelay.sources.tables import BROADCAST_ROW_LIMIT, bounded_broadcast

INVALID_JSON = 0
ACCEPTED = 1
FAILED = 2
INVALID_JSON_MESSAGE = "Invalid JSON"


def usable_id(change_uid: Column) -> Column:
    """A change id that ingest stores: neither NULL nor the nil GUID."""
    return change_uid.isNotNull() & ~is_nil(change_uid)


def batch_outcomes(envelopes: DataFrame) -> DataFrame:
    """One row per batch: validity, decoded ``items``, ``error_id``, ``run_status``, ``error_message``
    and the header (``branch_uid``, ``station_uid`` of the lowest-pos usable row).

    ``envelopes`` must hold one row per batch_id (see ``wire.dedupe_envelopes``).
    """
    with_items = wire.with_decoded_changes(envelopes)
    first_bad = F.get(F.filter("items", lambda x: x["bad_field"].isNotNull()), 0)
    usable = F.filter("items", lambda x: usable_id(x["change_uid"]))
    failed = F.col("_first_bad").isNotNull()
    error_id = (F.when(~F.col("is_valid"), F.lit(INVALID_JSON))
                .when(failed, F.lit(FAILED)).otherwise(F.lit(ACCEPTED)))
    run_status = (F.when(~F.col("is_valid"), F.lit(None).cast("int"))
                  .when(failed, F.lit(RUN_FAILED))
                  .when(F.size("_usable") > 0, F.lit(RUN_SUCCESS))
                  .otherwise(F.lit(RUN_NO_DATA)))
    message = (F.when(~F.col("is_valid"), F.lit(INVALID_JSON_MESSAGE))
               .when(failed, F.concat(F.lit("Conversion failed for "), F.col("_first_bad.bad_field"),
                                      F.lit(" in element "), F.col("_first_bad.pos").cast("string")))
               .otherwise(F.lit("")))
    header_ok = ~failed & F.col("is_valid")
    return (with_items
            .withColumn("_first_bad", first_bad)
            .withColumn("_usable", usable)
            .select("*",
                    error_id.cast("int").alias("error_id"),
                    run_status.cast("int").alias("run_status"),
                    message.alias("error_message"),
                    F.when(header_ok, F.get(F.col("_usable"), 0)["branch_uid"]).alias("branch_uid"),
                    F.when(header_ok, F.get(F.col("_usable"), 0)["station_uid"]).alias("station_uid"))
            .drop("_first_bad", "_usable"))


def accepted_rows(outcomes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Usable decoded rows of accepted batches (error_id 1): replays and repeated ids included."""
    keep = ["batch_id"] + [c for c in (keep or []) if c != "batch_id"]
    # The batch test sits inside the generator, so the decoded items are not
    # recomputed by a filter pushed below the projection that builds them.
    items = F.when(F.col("error_id") == ACCEPTED, F.col("items"))
    return wire.shred(outcomes, keep, items).where(usable_id(F.col("change_uid"))).drop("bad_field")


def held_ids(central_ids: DataFrame, received: DataFrame) -> DataFrame:
    """The ``received`` ids (one row each, read twice) that the central log holds.

    The log is by far the larger side.  Received ids of a checked number are sent to it, so that it is not shuffled.
    """
    ids = bounded_broadcast(received.select("change_uid"), BROADCAST_ROW_LIMIT)
    return central_ids.select("change_uid").join(ids, "change_uid", "left_semi").distinct()


def new_places(accepted: DataFrame, central_ids: DataFrame) -> DataFrame:
    """Where each id that the centre lacks occurs first: ``change_uid, received_at, batch_id, pos, origin_seq``.

    The first occurrence is by (received_at, batch_id, pos).  It is picked on
    these columns alone, with partial aggregation, so a hot id costs no single
    task.
    """
    checkpoint_dir(accepted.sparkSession)
    first = (accepted.groupBy("change_uid").agg(F.min(F.struct("received_at", "batch_id", "pos", "origin_seq")).alias("first"))
             .select("change_uid", "first.*").checkpoint(eager=True))
    return first.join(held_ids(central_ids, first), "change_uid", "left_anti")


def rows_at(accepted: DataFrame, places: DataFrame, codes, extra: tuple[str, ...] = ()) -> DataFrame:
    """The accepted rows at ``places``, as the centre stores them, with the columns ``extra`` of ``places``.

    The status is forced to code 5; secondary branch and station turn nil into NULL.
    """
    wanted = places.select(F.col("change_uid").alias("_uid"), F.col("batch_id").alias("_batch"), F.col("pos").alias("_pos"), *extra)
    out = accepted.join(wanted, (F.col("change_uid") == F.col("_uid")) & (F.col("pos") == F.col("_pos"))
                        & F.col("batch_id").eqNullSafe(F.col("_batch")), "inner")
    return out.select(
        *[codes.uid_lit(READY_TO_PROCESS).alias(c) if c == "status_uid"
          else nil_to_null(c).alias(c) if c in ("secondary_branch_uid", "station_uid")
          else F.col(c) for c in CHANGE_COLUMNS],
        "batch_id", "pos", "received_at", *extra)


def new_rows(accepted: DataFrame, central_ids: DataFrame, codes) -> DataFrame:
    """Idempotent insert: accepted rows whose id the centre lacks, first occurrence only.

    ``accepted`` is read twice, so it should come from written outcomes.
    """
    return rows_at(accepted, new_places(accepted, central_ids), codes)


def replay_counts(outcomes: DataFrame, central_ids: DataFrame) -> DataFrame:
    """Per received batch: its usable rows split into inserted, already held and repeated.

    ``already_held`` rows carry an id the centre has; ``inserted`` rows are the
    first occurrence of an id it lacks (the rows ``new_rows`` keeps);
    ``repeated`` rows carry such an id whose first occurrence lies in another
    row.  Batches that are not accepted count no usable rows.
    """
    usable = F.filter("items", lambda x: usable_id(x["change_uid"]))
    rows = outcomes.select("batch_id", "company_id", "received_at", "error_id",
                           F.inline_outer(F.when(F.col("error_id") == ACCEPTED, usable)))
    # The central ids, the per-batch counts and the first occurrences all read the decoded rows.
    checkpoint_dir(outcomes.sparkSession)
    rows = rows.select("batch_id", "company_id", "received_at", "error_id", "change_uid", "pos").checkpoint(eager=True)
    held = held_ids(central_ids, rows.select("change_uid").distinct()).withColumn("_held", F.lit(1))
    # Batches without usable rows keep one row with a NULL id, which matches nothing.
    flagged = rows.join(held, "change_uid", "left")
    per_batch = flagged.groupBy("batch_id", "company_id", "received_at", "error_id").agg(
        F.count("change_uid").alias("usable_rows"), F.count("_held").alias("already_held"))
    order = F.struct("received_at", "batch_id", "pos")
    firsts = (flagged.where(F.col("change_uid").isNotNull() & F.col("_held").isNull())
              .groupBy("change_uid").agg(F.min_by("batch_id", order).alias("batch_id")))
    inserted = firsts.groupBy("batch_id").agg(F.count(F.lit(1)).alias("inserted"))
    out = per_batch.join(inserted, "batch_id", "left").withColumn("inserted", F.coalesce("inserted", F.lit(0)))
    return out.select("batch_id", "company_id", "received_at", "error_id",
                      F.col("usable_rows").cast("long"), F.col("already_held").cast("long"),
                      (F.col("usable_rows") - F.col("already_held") - F.col("inserted")).cast("long")
                      .alias("repeated"),
                      F.col("inserted").cast("long"))


def batch_offsets(counts: DataFrame, order: list[str], parts: int) -> DataFrame:
    """Add ``_offset``: the sum of ``_n`` over all rows before each row in ``order``.

    A running total over one unpartitioned window would pull every row into a
    single task.  Instead the rows are range-partitioned on ``order`` into
    ``parts`` ranges and written once (so every later read sees the same
    ranges); each range's total then comes from a table of ``parts`` rows, and
    the running total inside a range is a window partitioned by range.
    """
    ranged = (counts.repartitionByRange(max(parts, 1), *order)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))
    totals = ranged.groupBy("_range").agg(F.sum("_n").alias("_range_n"))
    before_range = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_range", F.coalesce(F.sum("_range_n").over(before_range), F.lit(0)).alias("_start"))
    before = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # ``starts`` has one row per range, at most ``parts`` rows.
    return (ranged.join(F.broadcast(starts), "_range", "inner")
            .withColumn("_offset", F.col("_start") + F.coalesce(F.sum("_n").over(before), F.lit(0)))
            .drop("_range", "_start"))


def resequence(rows: DataFrame, last_seq: int) -> DataFrame:
    """Add ``central_seq``: last_seq + rank by batch (received_at, batch_id), origin_seq, pos.

    The global rank is built without sorting all rows in one task: a per-batch
    count table gives each batch its offset (a distributed running total, see
    ``batch_offsets``), and rows are numbered within their batch.  ``rows`` is
    read twice, so callers should pass written (checkpointed) rows.
    """
    local = Window.partitionBy("batch_id").orderBy(F.col("origin_seq").asc_nulls_first(), F.col("pos"))
    numbered = rows.withColumn("_local", F.row_number().over(local))
    counts = numbered.groupBy("batch_id", "received_at").agg(F.count(F.lit(1)).alias("_n"))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    offsets = batch_offsets(counts, ["received_at", "batch_id"], parts).select("batch_id", "_offset")
    return (numbered.join(offsets, "batch_id", "inner")
            .withColumn("central_seq", (F.lit(last_seq) + F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_offset", "_local"))


def run_uid_of(batch_id: Column) -> Column:
    return stable_uid(F.lit("ingest-run"), batch_id)


def run_log(outcomes: DataFrame, sync_iface: DataFrame, run_codes, now: Column) -> DataFrame:
    """One run row per batch of valid JSON (error_id 1 or 2) with its outcome."""
    logged = wire.keep_where(outcomes, F.col("error_id").isin(ACCEPTED, FAILED))
    interfaces = bounded_broadcast(sync_iface.select("company_id", "interface_uid"), BROADCAST_ROW_LIMIT)
    j = logged.join(interfaces, "company_id", "left")
    status_uid = F.lit(None).cast("string")
    for code in (RUN_FAILED, RUN_SUCCESS, RUN_NO_DATA):
        status_uid = F.when(F.col("run_status") == code, run_codes.uid_lit(code)).otherwise(status_uid)
    return j.select(
        run_uid_of(F.col("batch_id")).alias("run_uid"), "batch_id", "interface_uid", "branch_uid", "station_uid",
        status_uid.alias("run_status_uid"),
        F.when(F.col("run_status") == RUN_FAILED, F.col("error_message")).alias("error_message"),
        F.lit(0).cast("int").alias("create_user_id"),
        now.alias("create_date"))


def audit(accepted: DataFrame, codes, now: Column) -> DataFrame:
    """One audit row per usable row of each accepted batch, replays included."""
    return accepted.select(
        stable_uid(F.lit("ingest-audit"), F.col("batch_id"), F.col("pos")).alias("audit_uid"),
        run_uid_of(F.col("batch_id")).alias("run_uid"),
        "batch_id", "pos", "change_uid",
        codes.uid_lit(READY_TO_PROCESS).alias("status_uid"),
        F.lit(0).cast("int").alias("create_user_id"),
        now.alias("create_date"))
