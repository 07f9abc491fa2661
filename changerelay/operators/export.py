"""Export: claim each company's oldest ready changes, compact and order the batch.

All companies are served in one pass.  The claim is a per-company top-N, which
Spark evaluates as a partial limit on every map task before the shuffle
(``WindowGroupLimit``), so a company holding most of the backlog ships at most
N rows per task.  Everything after the claim works on at most N rows per
company.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changerelay.functions.keys import is_blank_key, key_norm
from changerelay.schemas import CHANGE_COLUMNS, MARK_SENT, PROCESSED, READY_TO_SEND
from changerelay.session import checkpoint_dir
from changerelay.sources.tables import BROADCAST_ROW_LIMIT, bounded_broadcast

DEFAULT_BATCH_SIZE = 200
# Spark limits groups before the shuffle up to this many rows (spark.sql.optimizer.windowGroupLimitThreshold).
EARLY_LIMIT = 1000
# Parts that a company's changes are ranked in first when more are claimed.
CLAIM_PARTS = 64

# Claim order: oldest first; ties by sequence, then id, so the claim is deterministic.
def claim_order() -> list[Column]:
    return [F.col("create_date").asc_nulls_first(), F.col("origin_seq").asc_nulls_first(), F.col("change_uid").asc()]


# Send order within a batch follows the source sequence, not the date.
def send_order() -> list[Column]:
    return [F.col("origin_seq").asc_nulls_first(), F.col("change_uid").asc()]


def with_outbox_columns(df: DataFrame) -> DataFrame:
    """Ensure all 15 change columns exist (a missing one is NULL) in wire order."""
    from changerelay.schemas import CHANGE_FIELDS

    cols = []
    for name, dtype in CHANGE_FIELDS:
        cols.append(F.col(name) if name in df.columns else F.lit(None).cast(dtype).alias(name))
    extra = [c for c in df.columns if c not in CHANGE_COLUMNS]
    return df.select(*cols, *extra)


def company_scope(changes: DataFrame, branches: DataFrame, company_id: int | None = None) -> DataFrame:
    """Attach each change's company through its branch; unknown or NULL branches drop out."""
    branch_company = branches.select("branch_uid", "company_id")
    if company_id is not None:
        branch_company = branch_company.where(F.col("company_id") == F.lit(company_id))
    return changes.join(branch_company, "branch_uid", "inner").select(*changes.columns, "company_id")


def status_filter(changes: DataFrame, codes, status: int) -> DataFrame:
    """Changes whose status uid maps to ``status``; a literal IN list, pushed to the scan."""
    return changes.where(codes.has("status_uid", status))


def ready_changes(outbox: DataFrame, branches: DataFrame, codes, status: int = READY_TO_SEND) -> DataFrame:
    """Changes at ``status`` with a known company."""
    return company_scope(status_filter(outbox, codes, status), branches)


def claim(scoped: DataFrame, batch_size: int) -> DataFrame:
    """Each company's first ``batch_size`` changes in claim order.

    Above ``EARLY_LIMIT`` the changes are first cut to the oldest of each (company, part), so that no task sorts the
    whole backlog of a company.
    """
    if batch_size < 0:
        raise ValueError("batch_size must not be negative")
    if batch_size > EARLY_LIMIT:
        parts = scoped.withColumn("_part", F.pmod(F.hash("change_uid"), F.lit(CLAIM_PARTS)))
        scoped = _first(parts, ["company_id", "_part"], batch_size).drop("_part")
    return _first(scoped, ["company_id"], batch_size)


def _first(rows: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The first ``count`` rows of each group in claim order."""
    w = Window.partitionBy(*keys).orderBy(*claim_order())
    return (rows.withColumn("_claim_rank", F.row_number().over(w))
            .where(F.col("_claim_rank") <= F.lit(count))
            .drop("_claim_rank"))


def claim_rank(scoped: DataFrame) -> DataFrame:
    """Add ``claim_rank``: each change's 1-based place in its company's claim order.

    A company's whole backlog is never sorted in one task: the changes are
    dealt into ranges of the full claim order and written once, ranked within
    their range, and each range's offset is the running total of the company's
    earlier ranges, computed on the small count table.  A bulk load within one
    moment is split like any other.
    """
    checkpoint_dir(scoped.sparkSession)
    parts = int(scoped.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = (scoped.repartitionByRange(parts, F.col("company_id"), *claim_order())
                .withColumn("_bucket", F.spark_partition_id())
                .checkpoint(eager=True))
    counts = bucketed.groupBy("company_id", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy("company_id").orderBy(F.col("_bucket").asc())
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("company_id", "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("company_id", "_bucket").orderBy(*claim_order())
    ranked = bucketed.withColumn("_local", F.row_number().over(local))
    joined = ranked.join(offsets, ["company_id", "_bucket"], "inner")
    return joined.withColumn("claim_rank", (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_bucket", "_offset", "_local")


def batch_numbers(scoped: DataFrame, batch_size: int) -> DataFrame:
    """Number every ready change with the export tick (1, 2, ...) that would claim it."""
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    ranked = claim_rank(scoped)
    return ranked.withColumn(
        "batch_no", (F.floor((F.col("claim_rank") - 1) / F.lit(batch_size)) + 1).cast("int")).drop("claim_rank")


def superseded_flag(batch: DataFrame, batch_keys: list[str] | None = None,
                    case_sensitive: bool = False) -> DataFrame:
    """Add ``superseded``: a newer version of the same natural key is in the same batch.

    The key is (table_uid, primary_key) compared without trailing spaces and,
    unless ``case_sensitive``, without case.  Blank keys, NULL tables and NULL
    sequences are exempt; every version tied at the highest sequence survives.
    """
    keys = batch_keys or ["company_id"]
    norm = key_norm("primary_key", case_sensitive)
    w = Window.partitionBy(*[F.col(k) for k in keys], F.col("table_uid"), norm)
    newest = F.max("origin_seq").over(w)
    eligible = (~is_blank_key("primary_key")) & F.col("table_uid").isNotNull() & F.col("origin_seq").isNotNull()
    return batch.withColumn("superseded", F.coalesce(eligible & (F.col("origin_seq") < newest), F.lit(False)))


def duplicate_keys(batch: DataFrame, batch_keys: list[str] | None = None) -> DataFrame:
    """Natural keys occurring more than once in a batch, with their highest sequence."""
    keys = batch_keys or ["company_id"]
    return (batch.where(~is_blank_key("primary_key"))
            .groupBy(*keys, "table_uid", key_norm("primary_key").alias("key_norm"))
            .agg(F.max("origin_seq").alias("max_seq"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") > 1))


def send_position(batch: DataFrame, batch_keys: list[str] | None = None) -> DataFrame:
    """Add ``pos``: 1-based send order within each batch (sequence order, then id)."""
    keys = batch_keys or ["company_id"]
    w = Window.partitionBy(*keys).orderBy(*send_order())
    return batch.withColumn("pos", F.row_number().over(w).cast("int"))


def survivors(flagged: DataFrame) -> DataFrame:
    """Drop superseded versions; the batch is not topped up."""
    return flagged.where(~F.col("superseded")).drop("superseded")


def claim_outcome_status(flagged: DataFrame, codes) -> DataFrame:
    """(change_uid, new_status_uid) for every claimed change: 6 when superseded, else 9."""
    return flagged.select(
        "change_uid",
        F.when(F.col("superseded"), codes.uid_lit(PROCESSED)).otherwise(codes.uid_lit(MARK_SENT))
        .alias("new_status_uid"))


def apply_status_updates(outbox: DataFrame, updates: DataFrame, bounded_rows: int | None = None) -> DataFrame:
    """The outbox with ``updates(change_uid, new_status_uid)`` applied; other rows keep their status.

    ``updates`` must hold one row per id.  When its size has a proven bound
    (``bounded_rows``, e.g. N rows per company) below the broadcast limit, it is
    broadcast so the outbox is not shuffled; otherwise it is a shuffle join.
    """
    side = updates
    if bounded_rows is not None and bounded_rows <= BROADCAST_ROW_LIMIT:
        side = F.broadcast(updates)
    joined = outbox.join(side, "change_uid", "left")
    return joined.select(
        *[F.coalesce(F.col("new_status_uid"), F.col("status_uid")).alias("status_uid") if c == "status_uid"
          else F.col(c) for c in outbox.columns])


def export_audit(batch_survivors: DataFrame, open_runs: DataFrame, now: Column, tick: str) -> DataFrame:
    """One audit row per surviving change whose company has an open run.

    The recorded status is the change's own status before the claim, and the
    user is the change's own.  ``open_runs`` has one row per company.
    """
    from changerelay.functions.keys import stable_uid

    runs = bounded_broadcast(open_runs.select("company_id", "run_uid"), BROADCAST_ROW_LIMIT)
    j = batch_survivors.join(runs, "company_id", "inner")
    return j.select(
        stable_uid(F.lit("export-audit"), F.lit(tick), F.col("run_uid"), F.col("change_uid")).alias("audit_uid"),
        "run_uid", "change_uid", "status_uid",
        F.lit(None).cast("string").alias("error_code_uid"),
        F.lit(None).cast("string").alias("error_message"),
        "create_user_id",
        now.alias("create_date"),
    )
