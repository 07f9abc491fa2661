"""Small cases for replicated rows, archives, running totals and percentiles, with expected values written out or computed plainly."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from changerelay.operators.percentiles import percentiles
from changerelay.operators.running import running
from changerelay.plans import archive, replica
from changerelay.plans.context import Job
from tests.tables import STATUS, T1, T2, change, uid, write_tables

NOW = dt.datetime(2025, 6, 1)


def central(n, place, status=5, **extra):
    return change(n, status=status, **extra) | {"central_seq": place, "received_at": NOW}


def test_running_results_of_groups_that_span_many_ranges(spark):
    made = random.Random(7)
    rows = [("hot" if made.random() < 0.7 else f"g{made.randint(1, 40)}", i, made.choice([None, *range(50)])) for i in range(3_000)]
    table = spark.createDataFrame(made.sample(rows, len(rows)), "g string, i int, v int")
    out = running(table, ["g"], ["i"], sums={"total": F.col("v"), "n": F.lit(1)}, largest={"top": F.col("v")}, following={"next": "v"})
    got = {r["i"]: (r["total"], r["n"], r["top"], r["next"] and r["next"]["value"], r["next"] is None) for r in out.collect()}
    groups = {}
    for g, i, v in rows:
        groups.setdefault(g, []).append((i, v))
    for members in groups.values():
        for at, (i, _) in enumerate(members):
            seen = [v for _, v in members[:at + 1] if v is not None]
            after = members[at + 1:at + 2]
            assert got[i] == (sum(seen), at + 1, max(seen, default=None), after[0][1] if after else None, not after)


def test_percentiles_are_values_that_occur(spark):
    made = random.Random(8)
    groups = {None: [5], "a": [made.randint(-10**12, 10**12) for _ in range(700)], "b": [1, 1, 1, 2], "c": [None], "d": list(range(20))}
    table = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v long")
    rows = percentiles(table.select(F.struct("g").alias("g"), "v"), "g", "v", {"half": 50, "most": 95}).collect()
    wanted = {g: tuple(sorted(v)[-(-p * len(v) // 100) - 1] for p in (50, 95)) for g, v in groups.items() if g != "c"}
    assert {r["g"]["g"]: (r["half"], r["most"]) for r in rows} == wanted


def test_the_newest_version_wins_whenever_it_arrives(spark, scratch):
    first = [central(1, 1, key="A"), central(2, 2, key="a "), central(3, 3, key="gone", is_delete=True), central(4, 4, key=" "), central(5, 5, table=T2, key="b")]
    folder = write_tables(spark, os.path.join(scratch, "one"), inbox_log=first)
    replica.run_central_apply(Job(spark, folder, f"{scratch}/state", NOW))

    def rows():
        return {(r["table_uid"], r["key_norm"]): r["change_uid"] for r in replica.replicated_rows(replica.stored_versions(spark, f"{scratch}/state")).collect()}

    assert rows() == {(T1, "a"): uid(1, 2), (T2, "b"): uid(1, 5)}
    assert spark.read.parquet(f"{scratch}/state/set_aside").count() == 1
    assert {r["central_seq"] for r in spark.read.parquet(f"{scratch}/state/central_status").where(F.col("status_uid") == STATUS[6]).collect()} == {1, 2, 3, 5}
    # Later arrivals: an older version of a deleted row and of a row, a newer version, and a delete.
    late = [central(6, 6, seq=0, key="gone"), central(7, 7, seq=0, key="a"), central(8, 8, key="new"), central(9, 9, table=T2, key="B", is_delete=True)]
    folder = write_tables(spark, os.path.join(scratch, "two"), inbox_log=first + late)
    for _ in range(2):  # a repeated tick changes nothing
        replica.run_central_apply(Job(spark, folder, f"{scratch}/state", NOW + dt.timedelta(minutes=1)))
        assert rows() == {(T1, "a"): uid(1, 2), (T1, "new"): uid(1, 8)}


def test_archive_and_outbox_are_all_changes_once(spark, scratch):
    outbox = [change(1, key="a", status=6), change(2, key="b", status=2), change(3, key="c", status=2), change(4, status=1), change(5, key=" ", status=6), change(6, status=9)]
    log = [central(2, 1), central(90, 2, key="A", seq=50), central(4, 3), central(6, 4), central(91, 5, key="C", seq=3)]
    folder = write_tables(spark, os.path.join(scratch, "tables"), outbox=outbox, inbox_log=log)
    job = Job(spark, folder, f"{scratch}/state", NOW)
    for _ in range(2):
        archive.run_archive(job)
        gone = {r["change_uid"]: r["reason"] for r in archive.archived_changes(spark, job.state).collect()}
        assert gone == {uid(1, 1): "replaced", uid(1, 2): "held"}
        assert sorted(r["change_uid"] for r in spark.read.parquet(f"{job.state}/outbox").collect()) == [uid(1, n) for n in (3, 4, 5, 6)]
    archive.run_archive(Job(spark, folder, job.state, NOW + dt.timedelta(minutes=1)))
    assert archive.archived_changes(spark, job.state).count() == 2


def test_status_filters_reach_the_scan_with_stored_statuses(spark, scratch):
    from changerelay.plans import export

    folder = write_tables(spark, os.path.join(scratch, "tables"), outbox=[change(n) for n in range(1, 7)])
    export.run_export_tick(Job(spark, folder, f"{scratch}/state", NOW), 4)
    waiting = Job(spark, folder, f"{scratch}/state", NOW + dt.timedelta(minutes=1)).changes_at(1)
    assert "PushedFilters: [IsNotNull(status_uid), EqualTo(status_uid" in waiting._jdf.queryExecution().toString()
    assert sorted(r["change_uid"] for r in waiting.collect()) == [uid(1, 5), uid(1, 6)]
