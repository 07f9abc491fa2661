"""Handshake: ask the centre about in-flight changes and store its answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changerelay.schemas import READY_TO_PROCESS, READY_TO_SEND, SENT

# Code answered for a change the centre never received.  Answering 1 (ready to
# send) makes the source send it again; answering 5 reproduces the original
# service, which strands such changes forever.
RESEND_MISSING = READY_TO_SEND
AS_WRITTEN_MISSING = READY_TO_PROCESS


def centre_state(inbox: DataFrame, ids: DataFrame | None = None, bounded: bool = False) -> DataFrame:
    """(change_uid, centre_status_uid): the status of each id's newest central row.

    The central log grows without limit, so only three columns are read, and
    when ``ids`` is given the log is first semi-joined to it (broadcast when
    ``bounded``), so only the asked-about rows are aggregated.
    """
    log = inbox.select("change_uid", "central_seq", "status_uid")
    if ids is not None:
        side = ids.select("change_uid").distinct()
        log = log.join(F.broadcast(side) if bounded else side, "change_uid", "left_semi")
    return log.groupBy("change_uid").agg(
        F.max_by("status_uid", "central_seq").alias("centre_status_uid"))


def answer(requests: DataFrame, centre: DataFrame, codes, missing_status: int = RESEND_MISSING,
           bounded: bool = False) -> DataFrame:
    """Add ``status_uid`` (the answer) to each request row, replacing the request's own status.

    Absent at the centre: the uid of ``missing_status``; at the centre with code 5:
    the code-2 uid; otherwise the centre's status uid as stored.
    """
    req = requests.drop("status_uid")
    side = F.broadcast(centre) if bounded else centre
    j = req.join(side, "change_uid", "left")
    present = F.col("centre_status_uid").isNotNull()
    ans = (F.when(~present, codes.uid_lit(missing_status))
           .when(codes.has("centre_status_uid", READY_TO_PROCESS), codes.uid_lit(SENT))
           .otherwise(F.col("centre_status_uid")))
    return j.withColumn("status_uid", ans).drop("centre_status_uid")


def requests_json(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """One JSON request array per group, in ``pos`` order, with PascalCase keys."""
    item = F.struct(F.col("pos"), F.col("change_uid"), F.col("status_uid"))
    ordered = F.array_sort(F.collect_list(item))
    as_wire = F.transform(ordered, lambda x: F.struct(
        x["change_uid"].alias("SSReplicationDataUID"), x["status_uid"].alias("SSReplicationStatusUID")))
    return rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).cast("int").alias("items"),
        F.to_json(as_wire, {"ignoreNullFields": "false"}).alias("payload"))


def replies_json(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """One JSON reply array per group, in ``pos`` order, with camelCase keys."""
    item = F.struct(F.col("pos"), F.col("change_uid"), F.col("status_uid"))
    ordered = F.array_sort(F.collect_list(item))
    as_wire = F.transform(ordered, lambda x: F.struct(
        x["change_uid"].alias("ssReplicationDataUID"), x["status_uid"].alias("ssReplicationStatusUID")))
    return rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).cast("int").alias("items"),
        F.to_json(as_wire, {"ignoreNullFields": "false"}).alias("payload"))
