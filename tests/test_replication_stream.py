"""The replication stream: lost changes arrive after all, and a restart neither repeats nor loses one."""

import datetime as dt
import os

import pytest

from changerelay.plans import catch_up
from changerelay.streaming.replication_stream import stream_replication
from tests.tables import change, uid, write_tables

NOW = dt.datetime(2025, 6, 1)


def test_lost_changes_arrive_across_a_restart(spark, scratch, monkeypatch):
    first = [change(1, key="a"), change(2, key="a"), change(3, key="lost", status=9), change(4, status=2), change(5, branch=uid(2, 77))]
    folder = write_tables(spark, os.path.join(scratch, "tables"), outbox=first)
    output, run_pass, calls = f"{scratch}/out", catch_up.run_pass, []

    def stop_once(*args):
        calls.append(1)
        if len(calls) == 2:
            raise OSError("stopped")
        return run_pass(*args)

    monkeypatch.setattr(catch_up, "run_pass", stop_once)
    with pytest.raises(Exception, match="stopped"):
        stream_replication(spark, folder, output=output, now=NOW)
    rows = {r["change_uid"]: r["outcome"] for r in stream_replication(spark, folder, output=output, now=NOW).collect()}
    assert rows == {uid(1, 1): "superseded", uid(1, 2): "delivered", uid(1, 3): "delivered"}
    # New files bring a new change, a repeated one, and one that the centre refuses.
    later = write_tables(spark, os.path.join(scratch, "later"), outbox=[change(2, key="a"), change(6, key="b"), change(7, table="no guid", branch=uid(2, 2))])
    spark.read.parquet(f"{later}/outbox.parquet").write.mode("append").parquet(f"{folder}/outbox.parquet")
    rows = {r["change_uid"]: r["outcome"] for r in stream_replication(spark, folder, output=output, now=NOW).collect()}
    assert rows == {uid(1, 1): "superseded", uid(1, 2): "delivered", uid(1, 3): "delivered", uid(1, 6): "delivered", uid(1, 7): "failed"}
    held = [r["change_uid"] for r in spark.read.parquet(f"{output}/appended").collect()]
    assert sorted(held) == [uid(1, n) for n in (2, 3, 6)]
