"""Catching up after an outage: lost changes leave again, and a stop in the middle changes nothing."""

import datetime as dt
import os

import pytest

from changerelay.plans import catch_up, store
from changerelay.plans.context import Job
from tests.tables import RUN_STATUS, STATUS, T1, change, uid, write_tables

NOW = dt.datetime(2025, 6, 1)


def central(n, seq, status=5, **extra):
    return change(n, status=status, **extra) | {"central_seq": seq, "received_at": NOW}


@pytest.fixture()
def folder(spark, scratch):
    outbox = [change(n, key=f"K{n % 3}") for n in range(1, 8)]              # ready, with newer versions of the same keys
    outbox += [change(20, key="lost", status=9), change(21, key="held", status=9), change(22, status=2), change(23, status=5)]
    outbox += [change(30, key="away", branch=uid(2, 77)), change(31, key="odd", table="no guid", branch=uid(2, 2))]
    runs = [{"run_uid": uid(5, 1), "interface_uid": uid(9, 14), "run_status_uid": RUN_STATUS[1], "create_user_id": 0, "create_date": NOW}]
    return write_tables(spark, os.path.join(scratch, "tables"), outbox=outbox, tracking_runs=runs, inbox_log=[central(21, 4, 6), central(90, 9)])


def tables(spark, state):
    out = {}
    for name in ("outbox", "appended", "runs", "audit", "export_audit", "inbox", "status"):
        out[name] = sorted(map(str, spark.read.parquet(f"{state}/{name}").collect()))
    return out


def test_everything_that_can_arrive_arrives(spark, scratch, folder):
    rows = {r["change_uid"]: (r["status_uid"], r["at_centre"]) for r in catch_up.replication_catch_up(spark, folder, batch_size=3, now=NOW, state=f"{scratch}/state").collect()}
    code = {n: rows[uid(1, n)] for n in (1, 2, 3, 4, 5, 6, 7, 20, 21, 22, 23, 30, 31)}
    assert {code[n] for n in range(1, 8)} == {(STATUS[2], True)}
    assert code[31] == (STATUS[1], False)  # its batch is refused every time
    assert code[20] == (STATUS[2], True) and code[21] == (STATUS[6], True)
    assert (code[22], code[23], code[30]) == ((STATUS[2], False), (STATUS[5], False), (STATUS[1], False))
    new = spark.read.parquet(f"{scratch}/state/appended")
    assert sorted(r["central_seq"] for r in new.collect()) == list(range(10, 18))
    again = Job(spark, folder, f"{scratch}/state", NOW + dt.timedelta(minutes=1))
    assert catch_up.run_catch_up(again, 3) == 1 and catch_up.last_pass(again, store.tick_name(again.now)) == (1, 0)


def test_a_stop_in_the_middle_gives_the_same_tables(spark, scratch, folder, monkeypatch):
    catch_up.run_catch_up(Job(spark, folder, f"{scratch}/whole", NOW), 3)
    broken = Job(spark, folder, f"{scratch}/broken", NOW)
    store_statuses, calls = store.store_statuses, []

    def fail_once(*args):
        calls.append(1)
        if len(calls) == 2:
            raise OSError("stopped")
        store_statuses(*args)

    monkeypatch.setattr(store, "store_statuses", fail_once)
    with pytest.raises(OSError):
        catch_up.run_catch_up(broken, 3)
    catch_up.run_catch_up(broken, 3)
    catch_up.run_catch_up(broken, 3)
    assert tables(spark, f"{scratch}/broken") == tables(spark, f"{scratch}/whole")


def test_superseded_versions_are_not_sent(spark, scratch):
    folder = write_tables(spark, os.path.join(scratch, "tables"), outbox=[change(n, table=T1, key="one") for n in range(1, 5)])
    rows = catch_up.replication_catch_up(spark, folder, now=NOW, state=f"{scratch}/state").orderBy("change_uid").collect()
    assert [(r["status_uid"], r["at_centre"]) for r in rows] == [(STATUS[6], False)] * 3 + [(STATUS[2], True)]


def simulated(folder: str, size: int) -> dict:
    """Final status code and presence of each change, row by row."""
    import duckdb

    rows = duckdb.sql(f"""
        SELECT o.change_uid, s.status, b.company_id, o.create_date, o.origin_seq, o.table_uid, lower(rtrim(o.primary_key, ' ')) AS key
        FROM '{folder}/outbox.parquet' o LEFT JOIN '{folder}/branches.parquet' b USING (branch_uid) LEFT JOIN '{folder}/replication_status.parquet' s USING (status_uid)""").fetchall()
    centre = dict(duckdb.sql(f"""
        SELECT i.change_uid, arg_max(s.status, i.central_seq) FROM '{folder}/inbox_log.parquet' i JOIN '{folder}/replication_status.parquet' s USING (status_uid) GROUP BY 1""").fetchall())
    code, known = {r[0]: r[1] for r in rows}, [r for r in rows if r[2] is not None]
    known.sort(key=lambda r: (r[2], r[3] is not None, r[3], r[4] is not None, r[4] or 0, r[0]))
    before = None
    while before != code:
        before = dict(code)
        for company in {r[2] for r in known}:
            ready = [r for r in known if r[2] == company and before[r[0]] == 1]
            for at in range(0, len(ready), size):
                newest = {}
                for r in ready[at:at + size]:
                    if r[4] is not None:
                        newest[r[5:]] = max(newest.get(r[5:], r[4]), r[4])
                for r in ready[at:at + size]:
                    replaced = r[4] is not None and r[5] is not None and r[6] and r[4] < newest[r[5:]]
                    code[r[0]] = 6 if replaced else 9
                    if not replaced:
                        centre.setdefault(r[0], 5)
        for r in known:
            if code[r[0]] == 9:
                code[r[0]] = {None: 1, 5: 2}.get(centre.get(r[0]), centre.get(r[0]))
    return {r[0]: (code[r[0]], r[0] in centre) for r in rows}


def test_matches_a_plain_simulation(spark, sf_dir):
    codes = {r["status_uid"]: r["status"] for r in spark.read.parquet(f"{sf_dir}/replication_status.parquet").collect()}
    rows = catch_up.replication_catch_up(spark, sf_dir, batch_size=50).collect()
    assert {r["change_uid"]: (codes.get(r["status_uid"]), r["at_centre"]) for r in rows} == simulated(sf_dir, 50)
