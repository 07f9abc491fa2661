"""Handshake answers from the centre's state, in both rules for missing changes."""

import datetime as dt
import json

from changerelay.plans import handshake as H
from tests.tables import STATUS, change, uid, write_tables


def central(n, seq, status):
    row = change(n)
    row.update({"central_seq": seq, "status_uid": STATUS[status], "received_at": dt.datetime(2025, 4, 1)})
    return row


def test_answers(spark, scratch):
    outbox = [change(n, status=9) for n in range(1, 6)]
    inbox = [central(2, 10, 5), central(3, 11, 8), central(4, 12, 5), central(4, 13, 6)]
    folder = write_tables(spark, scratch, outbox=outbox, inbox_log=inbox)
    resend = {r.change_uid: r.status for r in H.handshake_reconcile(spark, folder).collect()}
    # absent -> 1 (resend), centre 5 -> 2, other -> as stored; the newest central row decides.
    assert resend == {uid(1, 1): 1, uid(1, 2): 2, uid(1, 3): 8, uid(1, 4): 6, uid(1, 5): 1}
    written = {r.change_uid: r.status for r in H.handshake_reconcile_as_written(spark, folder).collect()}
    assert written[uid(1, 1)] == 5 and written[uid(1, 2)] == 2
    applied = {r.change_uid: r.status_uid for r in H.handshake_apply(spark, folder).collect()}
    assert applied[uid(1, 1)] == STATUS[1] and applied[uid(1, 3)] == STATUS[8] and len(applied) == 5


def test_requests_replies_and_nil_ids(spark, scratch):
    request = [{"SSReplicationDataUID": uid(1, 1).upper(), "SSReplicationStatusUID": STATUS[5]},
               {"SSReplicationDataUID": "00000000-0000-0000-0000-000000000000", "SSReplicationStatusUID": STATUS[5]}]
    reply_a = [{"ssReplicationDataUID": uid(1, 1), "ssReplicationStatusUID": STATUS[2]}]
    reply_b = [{"ssReplicationDataUID": uid(1, 1), "ssReplicationStatusUID": STATUS[6]},
               {"ssReplicationDataUID": uid(1, 77), "ssReplicationStatusUID": STATUS[6]}]
    bad = [{"SSReplicationDataUID": "not-a-guid", "SSReplicationStatusUID": STATUS[5]}]
    acks = [
        {"batch_id": "q1", "company_id": 1, "direction": "request", "received_at": dt.datetime(2025, 5, 1, 1),
         "payload": json.dumps(request)},
        {"batch_id": "r1", "company_id": 1, "direction": "reply", "received_at": dt.datetime(2025, 5, 1, 2),
         "payload": json.dumps(reply_a)},
        {"batch_id": "r2", "company_id": 1, "direction": "reply", "received_at": dt.datetime(2025, 5, 1, 3),
         "payload": json.dumps(reply_b)},
        {"batch_id": "q2", "company_id": 1, "direction": "request", "received_at": dt.datetime(2025, 5, 1, 4),
         "payload": json.dumps(bad)},
        {"batch_id": "r3", "company_id": 1, "direction": "reply", "received_at": dt.datetime(2025, 5, 1, 5),
         "payload": "[{"},
    ]
    folder = write_tables(spark, scratch, outbox=[change(1, status=9)], ack_envelopes=acks)
    decoded = H.ack_decode(spark, folder).collect()
    assert {(r.batch_id, r.pos) for r in decoded} == {("q1", 1), ("q1", 2), ("r1", 1), ("r2", 1), ("r2", 2)}
    assert [r.change_uid for r in decoded if r.batch_id == "q1" and r.pos == 1] == [uid(1, 1)]
    answers = H.handshake_answer(spark, folder).collect()
    assert [(r.batch_id, r.pos, r.status_uid) for r in answers] == [("q1", 1, STATUS[1])]
    applied = H.handshake_apply_replies(spark, folder).collect()
    assert [(r.change_uid, r.old_status_uid, r.status_uid) for r in applied] == [(uid(1, 1), STATUS[9], STATUS[6])]


def test_ack_encode_round_trip(spark, scratch):
    from pyspark.sql import functions as F

    from changerelay.operators import wire

    folder = write_tables(spark, scratch, outbox=[change(n, status=9) for n in range(1, 4)])
    encoded = H.ack_encode(spark, folder)
    decoded = wire.decode_acks(encoded.select("batch_id", "payload")).select("change_uid", "status_uid", "pos")
    pending = H.handshake_pending(spark, folder).select("change_uid", "status_uid", "pos")
    assert sorted(map(tuple, decoded.collect())) == sorted(map(tuple, pending.collect()))
    assert encoded.select(F.sum("items")).first()[0] == 3
