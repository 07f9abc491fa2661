"""Ingest outcomes per batch, the idempotent insert and the wire round trip."""

import datetime as dt
import json

from pyspark.sql import functions as F

from changerelay.functions import wire as W
from changerelay.operators import ingest as ing
from changerelay.operators import wire
from changerelay.plans import cycle
from changerelay.plans import ingest as I
from changerelay.plans.context import Job
from changerelay.schemas import CHANGE_COLUMNS, NIL_UID, WIRE_KEYS, WIRE_NAME
from tests.tables import STATUS, change, uid, write_tables


def wire_item(row, **override):
    out = {}
    for c in CHANGE_COLUMNS:
        v = row[c]
        if isinstance(v, dt.datetime):
            v = v.strftime("%Y-%m-%dT%H:%M:%S.%f") + "0"
        if v is None and c.endswith("_uid"):
            v = NIL_UID
        out[WIRE_NAME[c]] = v
    out.update(override)
    return out


def envelope(batch, payload, minute):
    return {"batch_id": batch, "company_id": 1, "received_at": dt.datetime(2025, 5, 1, 0, minute),
            "payload": payload if isinstance(payload, str) else json.dumps(payload)}


def test_ingest_outcomes_per_batch(spark, scratch):
    a, b, c, d = (wire_item(change(n)) for n in (1, 2, 3, 4))
    bad_date = wire_item(change(6), CreateDate="2025-02-30T25:61:00")
    nil = wire_item(change(5), SSReplicationDataUID=NIL_UID)
    envelopes = [
        envelope("b1-two-new", [a, b], 1),
        envelope("b2-same-again", [a, b], 2),
        envelope("b3-new-and-nil", [c, nil], 3),
        envelope("b4-only-nil", [nil], 4),
        envelope("b5-empty", [], 5),
        envelope("b6-truncated", '[{"a":1}', 6),
        envelope("b7-bad-date", [d, bad_date], 7),
        envelope("b8-same-id-twice", [wire_item(change(8)), wire_item(change(8))], 8),
    ]
    folder = write_tables(spark, scratch, export_envelopes=envelopes)
    outcome = {r.batch_id: (r.error_id, r.run_status) for r in I.ingest_outcome(spark, folder).collect()}
    assert outcome == {"b1-two-new": (1, 2), "b2-same-again": (1, 2), "b3-new-and-nil": (1, 2),
                       "b4-only-nil": (1, 3), "b5-empty": (1, 3), "b6-truncated": (0, None),
                       "b7-bad-date": (2, 0), "b8-same-id-twice": (1, 2)}
    appended = I.ingest_batch(spark, folder).collect()
    per_batch = {}
    for r in I.ingest_new_rows(spark, folder).collect():
        per_batch[r.batch_id] = per_batch.get(r.batch_id, 0) + 1
    assert per_batch == {"b1-two-new": 2, "b3-new-and-nil": 1, "b8-same-id-twice": 1}
    assert sorted(r.central_seq for r in appended) == [1, 2, 3, 4]
    assert {r.status_uid for r in appended} == {STATUS[5]}
    audit = {}
    for r in I.ingest_audit(spark, folder).collect():
        audit[r.batch_id] = audit.get(r.batch_id, 0) + 1
    assert audit == {"b1-two-new": 2, "b2-same-again": 2, "b3-new-and-nil": 1, "b8-same-id-twice": 2}
    runs = {r.batch_id: r for r in I.ingest_run_log(spark, folder).collect()}
    assert set(runs) == set(outcome) - {"b6-truncated"}
    assert runs["b7-bad-date"].error_message.startswith("Conversion failed for create_date")
    assert runs["b1-two-new"].branch_uid == change(1)["branch_uid"] and runs["b1-two-new"].error_message is None


def test_ingesting_twice_adds_nothing(spark, scratch):
    envelopes = [envelope("b1", [wire_item(change(n)) for n in range(1, 6)], 1),
                 envelope("b2", [wire_item(change(n)) for n in range(4, 9)], 2)]
    folder = write_tables(spark, scratch, export_envelopes=envelopes)
    job = Job(spark, folder)
    first = I.ingest_tick(job, job.table("export_envelopes"), job.table("inbox_log"))
    stored = first.appended.select("change_uid", "central_seq")
    assert stored.count() == 8
    second = I.ingest_tick(job, job.table("export_envelopes"), job.table("inbox_log").select(
        "change_uid", "central_seq").unionByName(stored))
    assert second.appended.count() == 0
    assert second.audit.count() == first.audit.count() == 10


def test_decode_inverts_encode(spark, scratch):
    rows = [change(1, key="Ærø-1 "), change(2, key=None, data_record=None), change(3, is_delete=True,
            station_uid=uid(5, 1), create_date=dt.datetime(2025, 3, 2, 1, 2, 3, 456789))]
    folder = write_tables(spark, scratch, outbox=rows)
    batch = cycle.changelog_scan(spark, folder).withColumn("company_id", F.lit(1)).withColumn(
        "pos", F.col("origin_seq").cast("int"))
    env = wire.encode_changes(batch, ["company_id"]).withColumn("batch_id", F.lit("rt"))
    decoded = wire.decode_changes(env).drop("batch_id", "pos", "bad_field")
    expected = batch.drop("company_id", "pos").withColumn(
        "secondary_branch_uid", F.lit(NIL_UID)).withColumn("station_uid", F.coalesce("station_uid", F.lit(NIL_UID)))
    assert sorted(map(tuple, decoded.collect())) == sorted(map(tuple, expected.select(*decoded.columns).collect()))


def test_payload_validation_is_strict(spark):
    cases = {
        '[{"a": 1}]': True, '  {"a": 1}  ': True, "[]": True, '{"a":1,"a":2}': True,
        "[1] x": False, "[1],[2]": False, "[1]] x": False, '{"a":1}} x': False, "5": False, '"s"': False,
        "{'a': 1}": False, "[NaN]": False, "[01]": False, "[1,]": False, '[{"a":1}': False, "": False, None: False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "payload string")
    got = {r.payload: r.v for r in df.select("payload", ing.wire.W.payload_is_valid(F.col("payload")).alias("v")).collect()}
    assert got == cases


def test_decode_names_the_first_bad_field(spark):
    payloads = [json.dumps([{"SSReplicationDataUID": "not-a-guid", "OriginSequenceNumber": "12x"}]),
                json.dumps([{"OriginSequenceNumber": "12", "CreateDate": "2025-03-04T05:06:07.1234567"}, 5]),
                json.dumps({"CreateUserUID": 1.5, "Unknown": 1})]
    env = spark.createDataFrame([(f"b{i}", p) for i, p in enumerate(payloads)], "batch_id string, payload string")
    rows = {(r.batch_id, r.pos): r for r in wire.decode_changes(env).collect()}
    assert rows[("b0", 1)].bad_field == "change_uid"
    assert rows[("b1", 1)].bad_field is None and rows[("b1", 1)].origin_seq == 12
    assert rows[("b1", 1)].create_date == dt.datetime(2025, 3, 4, 5, 6, 7, 123456)
    assert rows[("b1", 2)].bad_field == "element"
    assert rows[("b2", 1)].bad_field == "create_user_id"


def test_batch_offsets_match_a_sequential_running_total(spark):
    import random

    from changerelay.session import checkpoint_dir

    checkpoint_dir(spark)
    rng = random.Random(7)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(300):
        # Repeated times and a NULL time, so the order falls back to the batch id.
        received = None if i == 5 else base + dt.timedelta(minutes=rng.randrange(40))
        rows.append((f"b{i:04d}", received, rng.randrange(1, 9)))
    counts = spark.createDataFrame(rows, "batch_id string, received_at timestamp_ntz, _n long")
    order = sorted(rows, key=lambda r: (r[1] is not None, r[1] or base, r[0]))
    expected, total = {}, 0
    for batch_id, _, n in order:
        expected[batch_id] = total
        total += n
    for parts in (1, 7, 64):
        got = {r.batch_id: r._offset for r in ing.batch_offsets(counts, ["received_at", "batch_id"], parts).collect()}
        assert got == expected


def test_text_elements_are_not_objects(spark):
    # Made-up payloads: changes encoded twice, so that the array holds texts.
    payloads = ['["{oops"]', '["{\\"OriginSequenceNumber\\":1}", {"OriginSequenceNumber":2}]', '["\\u007b}"]']
    env = spark.createDataFrame([(f"b{i}", p) for i, p in enumerate(payloads)], "batch_id string, payload string")
    rows = {(r.batch_id, r.pos): (r.origin_seq, r.bad_field) for r in wire.decode_changes(env).collect()}
    assert rows == {("b0", 1): (None, "element"), ("b1", 1): (None, "element"), ("b1", 2): (2, None), ("b2", 1): (None, "element")}


def test_objects_that_repeat_a_key_stay_objects_and_texts_beside_them_do_not(spark):
    first, second = wire_item(change(1)), wire_item(change(2))
    payload = "[" + json.dumps(first)[:-1] + ', "Extra": 1, "Extra": 2}, ' + json.dumps(json.dumps(second)) + "]"
    table = spark.createDataFrame([("b", payload)], "batch_id string, payload string")
    rows = [(r.pos, r.change_uid, r.bad_field) for r in wire.decode_changes(table).orderBy("pos").collect()]
    assert rows == [(1, uid(1, 1), None), (2, None, "element")]


def test_one_parse_accepts_only_whole_arrays_of_objects(spark):
    item = json.dumps(wire_item(change(1)))
    # Payloads made up for this test: (payload, valid, read in one parse, bad field of each element)
    cases = [
        (f" [{item}, {item}]\n", True, True, [None, None]), (f"[{item}, null]", True, True, [None, "element"]), ("[]", True, True, []),
        (item, True, False, [None]), (f'[{item}, "{{x"]', True, False, [None, "element"]), (f"[{item}, [1]]", True, False, [None, "element"]),
        (f"[{item}]]", False, False, None), (f"[{item}],[{item}]", False, False, None), (f"[{item}] x", False, False, None),
        (f"[{item}", False, False, None), (f'[{item}, {{"a": "', False, False, None), ("", False, False, None), (None, False, False, None),
    ]
    rows = spark.createDataFrame([(n, c[0]) for n, c in enumerate(cases)], "batch_id int, payload string")
    whole = W.whole_objects(W.marked_objects(F.col("payload"), WIRE_KEYS), WIRE_KEYS).isNotNull().alias("once")
    once = {r.batch_id: r.once for r in rows.select("batch_id", whole).collect()}
    for r in wire.with_decoded_changes(rows).collect():
        bad = None if r["items"] is None else [x.bad_field for x in r["items"]]
        assert (r.payload, r.is_valid, once[r.batch_id], bad) == cases[r.batch_id]
