"""Compaction and claim rules on small hand-built batches."""

import datetime as dt

from changerelay.plans import export as E
from tests.tables import BASE_DATE, T1, T2, change, uid, write_tables


def _superseded(spark, folder):
    rows = E.superseded_changes(spark, folder).collect()
    return {r.origin_seq if r.origin_seq is not None else ("null", r.change_uid): r.superseded for r in rows}


def test_compaction_rules(spark, scratch):
    # One batch holding every case of the compaction rules.
    outbox = [
        change(1, 1, T1, "A"), change(2, 2, T1, "a "), change(3, 3, T1, "A", is_delete=True,
                                                           date=BASE_DATE - dt.timedelta(days=1)),
        change(4, 4, T2, "A"), change(5, 5, T1, "B"), change(6, 5, T1, "B"),
        change(7, 6, T1, ""), change(8, 7, T1, "  "), change(9, 8, T1, None),
        change(10, 9, None, "C"), change(11, 10, None, "C"), change(12, None, T1, "A"),
    ]
    folder = write_tables(spark, scratch, outbox=outbox)
    flags = {r.change_uid: r.superseded for r in E.superseded_changes(spark, folder).collect()}
    superseded = {cid for cid, s in flags.items() if s}
    assert superseded == {uid(1, 1), uid(1, 2)}
    assert len(flags) == 12
    survivors = E.export_batch(spark, folder).collect()
    assert len(survivors) == 10
    # Send order follows the sequence, NULL first, and returned rows keep their pre-claim status.
    order = [r.change_uid for r in sorted(survivors, key=lambda r: r.pos)]
    assert order[0] == uid(1, 12)
    assert {r.status_uid for r in survivors} == {uid(6, 1)}


def test_case_sensitive_keys_keep_versions_apart(spark, scratch):
    from changerelay.operators import export as ex

    folder = write_tables(spark, scratch, outbox=[change(1, 1, T1, "A"), change(2, 2, T1, "a ")])
    claimed = E.claimed_batches(E.Job(spark, folder))
    strict = {r.change_uid: r.superseded for r in ex.superseded_flag(claimed, case_sensitive=True).collect()}
    assert not any(strict.values())


def test_claim_takes_oldest_n_per_company_and_marks_statuses(spark, scratch):
    outbox = [change(i, i, T1, f"K{i}") for i in range(1, 6)]
    outbox += [change(10 + i, 10 + i, T1, f"K{i}", branch=uid(2, 2)) for i in range(1, 4)]
    outbox += [change(20, 20, T1, "X", branch=uid(2, 99)), change(21, 21, T1, "Y", status=9)]
    folder = write_tables(spark, scratch, outbox=outbox)
    claimed = E.export_select(spark, folder, batch_size=2).collect()
    by_company = {}
    for r in claimed:
        by_company.setdefault(r.company_id, []).append(r.origin_seq)
    assert {k: sorted(v) for k, v in by_company.items()} == {1: [1, 2], 2: [11, 12]}
    marks = {r.change_uid: r.status_uid for r in E.status_mark(spark, folder, batch_size=2).collect()}
    assert len(marks) == len(outbox)
    assert marks[uid(1, 1)] == uid(6, 9) and marks[uid(1, 3)] == uid(6, 1)
    assert marks[uid(1, 20)] == uid(6, 1)  # unknown branch: never claimed


def test_backlog_drain_first_batch_equals_export(spark, scratch):
    outbox = [change(i, i, T1, f"K{i % 4}", date=BASE_DATE + dt.timedelta(hours=i % 5)) for i in range(1, 30)]
    folder = write_tables(spark, scratch, outbox=outbox)
    drained = E.backlog_drain(spark, folder, batch_size=7).collect()
    first = {r.change_uid for r in drained if r.batch_no == 1}
    exported = {r.change_uid for r in E.export_batch(spark, folder, batch_size=7).collect()}
    assert first == exported
    assert max(r.batch_no for r in drained) == 5
