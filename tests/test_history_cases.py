"""Small cases for journeys, field histories, blind overwrites, rescued batches and captured tables, with expected values written out."""

import datetime as dt
import json
import os

import pytest

from changerelay.functions.json_text import intact_objects, object_members
from changerelay.plans import capture, history, salvage
from changerelay.plans.context import Job, read_sql
from changerelay.schemas import NIL_UID, WIRE_NAME
from tests.compare import assert_matches_sql
from tests.tables import BRANCH, STATUS, T1, change, uid, write_tables

NOW = dt.datetime(2025, 6, 1)
OTHER = uid(2, 2)


def at(minute):
    return dt.datetime(2025, 3, 1) + dt.timedelta(minutes=minute)


def central(n, minute, **extra):
    return change(n, **extra) | {"central_seq": n, "received_at": at(minute)}


def element(n, **extra):
    """A change as it is sent."""
    values = change(n) | {"create_date": "2025-03-04T05:06:07.1234567", "secondary_branch_uid": NIL_UID, "station_uid": NIL_UID}
    return {WIRE_NAME[name]: value for name, value in (values | extra).items()}


def batch(name, minute, payload):
    return {"batch_id": name, "company_id": 1, "received_at": at(minute), "payload": payload if isinstance(payload, str) else json.dumps(payload)}


def test_members_keep_their_text():
    text = ' {"a": 1.50, "b": {"x": [1, 2.0]}, "c": "q\\u00e9", "a": 1.0e2, "d": null, "": true} '
    assert object_members(text) == {"a": "1.0e2", "b": '{"x": [1, 2.0]}', "c": "qé", "": "true"}
    assert object_members("{}") == {}
    for wrong in (None, "", "[]", "{", '{"a"}', '{"a":1,}', '{"a":1}x', '{"a":01}', '{"a":NaN}', '{"a":1 "b":2}', "{a:1}", "{'a':1}", "{" * 99_999):
        assert object_members(wrong) is None


def test_objects_before_a_break():
    assert intact_objects(' [{"a": 1}, {"b": "]"} , {"c": ') == '[{"a": 1}, {"b": "]"}]'
    assert intact_objects('[{"a": 1}, 5, {"b": 2}]') == '[{"a": 1}]'
    assert intact_objects('[{"a": 1}]]') == '[{"a": 1}]'
    assert intact_objects("[") == intact_objects("[ {") == "[]"
    assert intact_objects(None) is intact_objects("") is intact_objects('{"a": 1}') is None


def test_how_far_changes_got(spark, scratch):
    def acks(name, direction, minute, *pairs):
        rows = [{"ssReplicationDataUID": i, "ssReplicationStatusUID": s} for i, s in pairs]
        return batch(name, minute, rows) | {"direction": direction}

    folder = write_tables(
        spark, os.path.join(scratch, "t"), outbox=[change(n) for n in range(1, 6)], inbox_log=[central(2, 9), central(2, 8), central(3, 7)],
        export_envelopes=[batch("b", 5, [element(1), element(1), element(2)]), batch("b", 5, [element(1), element(1), element(2)]), batch("a", 4, [element(1), {"OriginSequenceNumber": "x"}])],
        ack_envelopes=[acks("r", "request", 10, (uid(1, 3), STATUS[5])), acks("x", "reply", 12, (uid(1, 3), STATUS[6]), (uid(1, 3), STATUS[8]), (uid(1, 5), STATUS[1])),
                       acks("w", "reply", 11, (uid(1, 3), STATUS[5]))])
    got = {r[0]: tuple(r)[1:] for r in history.change_journey(spark, folder).collect()}
    assert got == {
        uid(1, 1): (2, at(4), None, 0, 0, None, "sent"), uid(1, 2): (1, at(5), at(8), 0, 0, None, "stored"), uid(1, 3): (0, None, at(7), 1, 2, STATUS[8], "answered"),
        uid(1, 4): (0, None, None, 0, 0, None, "waiting"), uid(1, 5): (0, None, None, 0, 1, STATUS[1], "waiting")}


def test_fields_are_compared_with_the_last_readable_version(spark, scratch):
    records = ['{"a": 1, "b": "x"}', '{"a": 1.0, "c": null}', "{broken", None, '{"a": 1.0, "b": "y"}']
    rows = [change(n, key="K" if n % 2 else "k ", data_record=r) for n, r in enumerate(records, 1)]
    rows += [change(6, key="K", is_delete=True, data_record='{"a": 7}'), change(7, key="K", data_record='{"b": "y"}'), change(8, key=" "), change(9, key="other", data_record="{}")]
    folder = write_tables(spark, os.path.join(scratch, "t"), outbox=rows)
    wanted = {(1, "a", None, "1"), (1, "b", None, "x"), (2, "a", "1", "1.0"), (2, "b", "x", None), (5, "b", None, "y"), (6, "a", "1.0", None), (6, "b", "y", None), (7, "b", None, "y")}
    got = history.field_history(spark, folder).collect()
    assert {(r["change_uid"], r["field"], r["old_value"], r["new_value"]) for r in got} == {(uid(1, n), *rest) for n, *rest in wanted}
    assert len(got) == len(wanted) and {(r["table_uid"], r["key_norm"], r["create_user_id"]) for r in got} == {(T1, "k", 7)}
    history.run_field_history(Job(spark, folder, f"{scratch}/state", NOW))
    assert {r["change_uid"] for r in spark.read.parquet(f"{scratch}/state/unreadable").collect()} == {uid(1, 3), uid(1, 4)}
    assert spark.read.parquet(f"{scratch}/state/field_changes").count() == len(wanted)


def test_blind_overwrites(spark, scratch):
    rows = [change(1, date=at(0)), change(2, date=at(5), branch=OTHER), change(3, date=at(10)), change(4, date=at(10), branch=OTHER),
            change(5, date=at(1), branch=uid(2, 3), status=6), change(6, date=at(20), key="else"), change(7, date=at(30), branch=uid(2, 4))]
    folder = write_tables(spark, os.path.join(scratch, "t"), outbox=rows, inbox_log=[central(1, 10), central(2, 30), central(3, 9), central(7, 40)])
    # 1 arrives at 10, just in time for 4. 3 arrived before it was made. 5 was replaced before it was sent.
    assert {r["change_uid"]: r["unseen"] for r in history.write_conflicts(spark, folder).collect()} == {uid(1, 2): 1, uid(1, 3): 1, uid(1, 7): 1}


def test_blind_overwrites_match_all_pairs(spark, duck, sf_dir):
    assert_matches_sql(history.write_conflicts(spark, sf_dir), duck, read_sql("write_conflicts"), "write_conflicts")


def test_good_changes_of_bad_batches_are_rescued_once(spark, scratch):
    broken = json.dumps([element(1), element(2), element(3)])[:-20]
    failed = [element(2), element(4, origin_seq="many"), element(5), element(6), element(7, change_uid=NIL_UID), 8, element(9)]
    envelopes = [batch("broken", 2, broken), batch("failed", 3, failed), batch("good", 4, [element(6)]), batch("lone", 1, json.dumps(element(10))[:-1]), batch("none", 1, "?")]
    folder = write_tables(spark, os.path.join(scratch, "t"), export_envelopes=envelopes, inbox_log=[central(9, 0)])
    got = {r["change_uid"]: r for r in salvage.batch_salvage(spark, folder).collect()}
    assert {i: (r["batch_id"], r["pos"]) for i, r in got.items()} == {uid(1, 1): ("broken", 1), uid(1, 2): ("broken", 2), uid(1, 5): ("failed", 3)}
    assert got[uid(1, 5)]["status_uid"] == STATUS[5] and got[uid(1, 5)]["station_uid"] is None
    for _ in range(2):
        salvage.run_batch_salvage(Job(spark, folder, f"{scratch}/state", NOW))
        later = Job(spark, folder, f"{scratch}/state", NOW + dt.timedelta(minutes=1))
        assert sorted(r["central_seq"] for r in later.table("inbox_log").collect()) == [9, 10, 11, 12]
    assert salvage.salvaged(later, later.table("export_envelopes"), later.table("inbox_log"))[0].count() == 0
    left = {(r["batch_id"], r["pos"]): r["reason"] for r in spark.read.parquet(f"{scratch}/state/unsalvaged").collect()}
    assert left == {("broken", 3): "Invalid JSON", ("lone", 1): "Invalid JSON", ("none", 1): "Invalid JSON", ("failed", 2): "Conversion failed for origin_seq",
                    ("failed", 5): "No usable id", ("failed", 6): "Conversion failed for element"}


@pytest.mark.parametrize("stopped", [False, True])
def test_captured_changes_lead_to_the_table(spark, scratch, monkeypatch, stopped):
    folder = write_tables(spark, os.path.join(scratch, "t"), outbox=[change(41)])
    source = capture.Source(T1, "k", BRANCH)
    states = [[(1, "a"), (2, None), (3, "c")], [(1, "a"), (3, "C"), (4, "d")], [(1, "a"), (3, "C"), (4, "d")], [(4, None)]]
    for minute, rows in enumerate(states):
        job = Job(spark, folder, f"{scratch}/state", NOW + dt.timedelta(minutes=minute))
        table = spark.createDataFrame(rows, "k long, v string")
        if stopped:  # after the table is written and before its changes are
            with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
                patch.setattr(capture, "table_changes", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
                capture.run_capture(job, source, spark.createDataFrame([(99, "lost")], table.schema))
        for _ in range(2):
            capture.run_capture(job, source, table)
    later = Job(spark, folder, f"{scratch}/state", NOW + dt.timedelta(hours=1))
    got = sorted(later.table("outbox").collect(), key=lambda r: r["origin_seq"])
    assert [(r["origin_seq"], r["primary_key"], r["is_delete"], r["data_record"] and json.loads(r["data_record"]).get("v")) for r in got[1:]] == [
        (42, "1", False, "a"), (43, "2", False, None), (44, "3", False, "c"), (45, "2", True, None), (46, "3", False, "C"), (47, "4", False, "d"),
        (48, "1", True, None), (49, "3", True, None), (50, "4", False, None)]
    assert len({r["change_uid"] for r in got}) == 10 and later.changes_at(1).count() == 10
