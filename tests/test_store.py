"""Writing ticks, delivery into the inbox, the change-log scan and the status seed."""

import datetime as dt
import os

from pyspark.sql import functions as F

from changerelay.plans import controller as C
from changerelay.plans import cycle
from changerelay.plans import export as E
from changerelay.plans import handshake as H
from changerelay.plans import ingest as ING
from changerelay.plans import monitoring as M
from changerelay.plans import store
from changerelay.plans.context import Job
from changerelay.schemas import CHANGE_COLUMNS
from changerelay.sources import inbox as inbox_io
from changerelay.sources.changelog import changelog_scan
from tests.tables import STATUS, T1, change, write_tables


def test_export_tick_retry_and_stored_statuses(spark, scratch):
    outbox = [change(n, n, T1, f"K{n % 3}") for n in range(1, 12)] + [change(20, status=9)]
    folder = write_tables(spark, os.path.join(scratch, "tables"), outbox=outbox)
    location = os.path.join(scratch, "state")
    job = Job(spark, folder)
    now = dt.datetime(2025, 6, 1)
    for _ in range(2):  # a retried tick replaces its own output
        E.write_export_tick(E.export_tick(job, 4, now), location, now)
    envelopes = spark.read.parquet(os.path.join(location, "envelopes"))
    assert envelopes.count() == 1 and envelopes.first()["items"] == 3
    stored = store.current_outbox(spark, job.table("outbox"), location)
    marked = E.status_mark(spark, folder, batch_size=4)
    assert sorted(map(tuple, stored.select("change_uid", "status_uid").collect())) == \
        sorted(map(tuple, marked.collect()))
    # The handshake of a later tick sees the stored statuses and stores its answers after them.
    later = dt.datetime(2025, 6, 1, 0, 1)
    hs = H.handshake_tick(job, stored, job.table("inbox_log"), 200, now=later)
    H.write_handshake_tick(hs, location, later)
    final = {r.change_uid: r.status_uid for r in store.current_outbox(spark, job.table("outbox"), location).collect()}
    asked = {r.change_uid for r in hs.answers.collect()}
    assert asked and all(final[c] == STATUS[1] for c in asked)  # the centre holds none of them


def test_the_first_tick_reads_the_outbox_without_a_shuffle(spark, scratch):
    folder = write_tables(spark, os.path.join(scratch, "tables"), outbox=[change(1), change(2, status=9)])
    ready = Job(spark, folder, os.path.join(scratch, "state")).changes_at(1)
    plan = ready._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
    assert [r.change_uid for r in ready.collect()] == [change(1)["change_uid"]]


def test_batch_deliver_replaces_only_its_tick(spark, scratch):
    folder = write_tables(spark, os.path.join(scratch, "tables"), outbox=[change(n) for n in range(1, 4)])
    location = os.path.join(scratch, "inbox")
    cycle.batch_deliver(spark, folder, location=location, tick="t1")
    cycle.batch_deliver(spark, folder, location=location, tick="t1")
    cycle.batch_deliver(spark, folder, location=location, tick="t2")
    delivered = inbox_io.read_inbox(spark, location)
    assert sorted((r.tick, r.company_id) for r in delivered.collect()) == [("t1", 1), ("t2", 1)]


def test_changelog_scan_json_lines_keeps_schema(spark, scratch):
    rows = [change(1, key=" Key "), change(2, key=None)]
    folder = write_tables(spark, os.path.join(scratch, "tables"), outbox=rows)
    json_dir = os.path.join(scratch, "json")
    (spark.read.parquet(os.path.join(folder, "outbox.parquet")).drop("station_uid")
     .withColumn("extra", F.lit(1)).write.json(json_dir))
    df = changelog_scan(spark, json_dir, "json")
    assert df.columns == CHANGE_COLUMNS
    got = {r.change_uid: r for r in df.collect()}
    assert len(got) == 2 and got[rows[0]["change_uid"]].primary_key == " Key "
    assert all(r.station_uid is None for r in got.values())
    assert dict(df.dtypes)["create_date"] == "timestamp_ntz" and dict(df.dtypes)["origin_seq"] == "bigint"
    assert got[rows[0]["change_uid"]].create_date == rows[0]["create_date"]


def test_status_seed_adds_only_a_missing_code(spark, scratch):
    from tests.tables import STATUS as S

    statuses = [{"status_uid": u, "status": c, "name": f"s{c}"} for c, u in S.items() if c != 9]
    folder = write_tables(spark, os.path.join(scratch, "tables"), replication_status=statuses)
    location = os.path.join(scratch, "seeded")
    M.write_status_seed(spark, folder, location)
    seeded = spark.read.parquet(os.path.join(location, "replication_status"))
    assert seeded.count() == 9 and seeded.where("status = 9").count() == 1
    assert spark.read.parquet(os.path.join(location, "status_label")).count() == 1
    again = M.seeded_status(seeded, 9, "other", "mark_sent")
    assert again.count() == 9


def test_changelog_scan_jdbc_reads_every_row_once(spark, scratch):
    from changerelay.sources.changelog import changelog_scan_jdbc

    # An in-process Derby database, private to this test run (no server, no port).
    url = f"jdbc:derby:memory:changelog{abs(hash(scratch)) % 10**8};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = [change(n, seq=n * 7) for n in range(1, 40)] + [change(99, seq=None)]
    folder = write_tables(spark, os.path.join(scratch, "tables"), outbox=rows)
    source = spark.read.parquet(os.path.join(folder, "outbox.parquet"))
    source.write.jdbc(url, "OUTBOX", mode="overwrite", properties=props)
    df = changelog_scan_jdbc(spark, url, "OUTBOX", partitions=4, properties=props)
    assert df.rdd.getNumPartitions() == 4
    assert df.columns == CHANGE_COLUMNS
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, source.select(*CHANGE_COLUMNS).collect()))


def test_ticks_go_on_from_the_last_one(spark, scratch):
    folder = write_tables(spark, os.path.join(scratch, "tables"), outbox=[change(n, n, T1, f"K{n}") for n in range(1, 8)])
    state = os.path.join(scratch, "state")
    first, second, third = (dt.datetime(2025, 6, 1, 0, minute) for minute in range(3))

    def sent(now):
        E.run_export_tick(Job(spark, folder, state, now), 3)
        rows = spark.read.parquet(os.path.join(state, "batch", f"tick={store.tick_name(now)}")).collect()
        return sorted(r.origin_seq for r in rows)

    assert sent(first) == [1, 2, 3]
    assert sent(second) == [4, 5, 6]
    assert sent(second) == [4, 5, 6]  # a retry sends the same changes again
    # The first envelope reaches the centre, the second is lost: its changes are exported again.
    envelopes = (spark.read.parquet(os.path.join(state, "envelopes")).where(F.col("tick") == store.tick_name(first))
                 .select("batch_id", "company_id", F.lit(first).cast("timestamp_ntz").alias("received_at"), "payload"))
    ING.run_ingest_tick(Job(spark, folder, state, second), envelopes)
    H.run_handshake_tick(Job(spark, folder, state, third))
    after = Job(spark, folder, state, dt.datetime(2025, 6, 1, 0, 3))
    status = {r.origin_seq: r.status_uid for r in after.table("outbox").collect()}
    assert [status[n] for n in range(1, 8)] == [STATUS[2]] * 3 + [STATUS[1]] * 4
    assert after.table("inbox_log").count() == 3
    assert sent(after.now) == [4, 5, 6]


def test_stored_rounds_go_on_from_the_last_one(spark, scratch):
    folder = write_tables(spark, os.path.join(scratch, "tables"), outbox=[change(n, n, T1, f"K{n}") for n in range(1, 6)])
    state = os.path.join(scratch, "state")
    for minute, arrived in ((0, 2), (1, 4), (1, 4), (2, 5)):  # the second round is run twice
        cycle.run_replication_round(Job(spark, folder, state, dt.datetime(2025, 6, 1, 0, minute)), 2)
        after = Job(spark, folder, state, dt.datetime(2025, 6, 1, 1))
        assert sorted(r.change_uid for r in after.table("inbox_log").collect()) == [change(n)["change_uid"] for n in range(1, arrived + 1)]
        status = {r.origin_seq: r.status_uid for r in after.table("outbox").collect()}
        assert [status[n] for n in range(1, 6)] == [STATUS[2]] * arrived + [STATUS[1]] * (5 - arrived)


def test_adaptive_ticks_go_on_from_the_last_one(spark, scratch):
    link = {"link_id": 1, "company_id": 1, "min_count": 1, "max_count": 5, "initial_count": 2}
    probe = {"link_id": 1, "seq": 1, "ts": dt.datetime(2025, 5, 1), "kind": "probe", "bytes": 10**7, "seconds": 1.0, "ok": True}
    folder = write_tables(spark, os.path.join(scratch, "tables"), outbox=[change(n, n, T1, f"K{n}") for n in range(1, 6)], link_settings=[link], link_telemetry=[probe])
    state = os.path.join(scratch, "state")
    for minute, wanted in ((0, [1, 2]), (1, [3, 4]), (1, [3, 4]), (2, [5]), (3, [])):
        job = Job(spark, folder, state, dt.datetime(2025, 6, 1, 0, minute))
        C.run_adaptive_export_tick(job)
        rows = spark.read.parquet(os.path.join(state, "batch")).where(F.col("tick") == store.tick_name(job.now))
        assert sorted(r.origin_seq for r in rows.collect()) == wanted


def test_received_replies_are_stored(spark, scratch):
    rows = [change(1, status=9), change(2, status=9)]
    payload = f'[{{"ssReplicationDataUID":"{rows[0]["change_uid"]}","ssReplicationStatusUID":"{STATUS[3]}"}}]'
    acks = [{"batch_id": "r", "company_id": 1, "direction": "reply", "received_at": dt.datetime(2025, 5, 1), "payload": payload}]
    folder = write_tables(spark, os.path.join(scratch, "tables"), outbox=rows, ack_envelopes=acks)
    job = Job(spark, folder, os.path.join(scratch, "state"))
    H.store_replies(job, job.table("ack_envelopes"))
    later = Job(spark, folder, job.state, dt.datetime(2025, 6, 2))
    assert {r.change_uid: r.status_uid for r in later.table("outbox").collect()} == {
        rows[0]["change_uid"]: STATUS[3], rows[1]["change_uid"]: STATUS[9]}


def test_large_claims_take_the_oldest_changes(spark, scratch):
    rows = [change(n, 2000 - n, T1, f"K{n}") for n in range(1, 1500)]
    folder = write_tables(spark, os.path.join(scratch, "tables"), outbox=rows)
    small, large = (E.export_select(spark, folder, n).collect() for n in (1000, 1200))
    in_order = sorted(rows, key=lambda r: (r["create_date"], r["origin_seq"], r["change_uid"]))
    assert {r.change_uid for r in small} == {r["change_uid"] for r in in_order[:1000]}
    assert {r.change_uid for r in large} == {r["change_uid"] for r in in_order[:1200]}
