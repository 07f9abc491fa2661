"""Small cases with expected values written out: strict patterns, empty retries, folder streams and tick times."""

import datetime as dt

from pyspark.sql import functions as F

from changerelay.functions.keys import is_guid
from changerelay.functions.wire import to_long
from changerelay.plans.context import now_lit
from changerelay.plans.monitoring import run_outcome_summary
from changerelay.sources.inbox import deliver, read_inbox
from changerelay.streaming.common import RUN_ONCE, table_stream


def test_values_that_end_in_a_newline_are_refused(spark):
    guid = "0a0b0c0d-0000-1111-2222-333344445555"
    row = spark.createDataFrame([(guid, guid + "\n", "12", "12\n")], "a string, b string, c string, d string") \
        .select(is_guid("a"), is_guid("b"), to_long(F.col("c")), to_long(F.col("d"))).first()
    assert tuple(row) == (True, False, 12, None)


def test_a_retry_without_envelopes_empties_its_own_tick_only(spark, scratch):
    one = spark.createDataFrame([("b1", 1, dt.datetime(2025, 6, 1), "[]")], "batch_id string, company_id int, received_at timestamp_ntz, payload string")
    for tick in ("2025-06-01 00:00:00", "2025-06-01 00:01:00"):
        deliver(one, f"{scratch}/inbox", tick)
    deliver(one.limit(0), f"{scratch}/inbox", "2025-06-01 00:00:00")
    assert [(r.tick, r.batch_id) for r in read_inbox(spark, f"{scratch}/inbox").collect()] == [("2025-06-01 00:01:00", "b1")]


def test_a_stream_reads_a_table_folder_given_by_uri(spark, scratch):
    table = spark.range(5)
    table.write.parquet(f"{scratch}/t.parquet")
    for place in (f"{scratch}/t.parquet", f"file://{scratch}/t.parquet"):
        out = f"{scratch}/out{len(place)}"
        table_stream(spark, place, table.schema).writeStream.format("parquet").option("checkpointLocation", out + "-state").trigger(**RUN_ONCE).start(out).awaitTermination()
        assert spark.read.parquet(out).count() == 5


def test_tick_times_do_not_depend_on_time_zones(spark, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "Europe/Berlin")
    time.tzset()
    try:
        assert spark.range(1).select(now_lit(dt.datetime(2025, 6, 1)).cast("string")).first()[0] == "2025-06-01 00:00:00"
    finally:
        monkeypatch.undo()
        time.tzset()


def test_messages_of_white_space_are_no_errors(spark, scratch, sf_dir):
    for name in ("interfaces", "interface_types", "tracking_status"):
        spark.read.parquet(f"{sf_dir}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    runs = spark.read.parquet(f"{sf_dir}/tracking_runs.parquet").limit(1)
    rows = runs.drop("error_message").crossJoin(spark.createDataFrame([("\n",), ("\t ",), ("",), (None,), ("down",)], "error_message string"))
    rows.select(runs.columns).write.parquet(f"{scratch}/tracking_runs.parquet")
    assert [(r.runs, r.with_error) for r in run_outcome_summary(spark, scratch).collect()] == [(5, 1)]
