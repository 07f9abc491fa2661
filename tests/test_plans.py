"""Physical plans: pushed filters, partial top-N before the shuffle, pruned central-log reads."""

import pytest

from changerelay.plans import export as E
from changerelay.plans import handshake as H
from changerelay.plans import ingest as I


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(sf_dir):
    return sf_dir


def test_claim_limits_per_company_before_the_shuffle(spark, folder):
    text = plan_text(E.export_select(spark, folder))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "PushedFilters: [IsNotNull(status_uid), In(status_uid" in text or "EqualTo(status_uid" in text
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_handshake_reads_three_columns_of_the_central_log(spark, folder):
    text = plan_text(H.handshake_reconcile(spark, folder))
    scans = [line for line in text.splitlines() if "inbox_log" in line]
    assert scans
    for line in scans:
        if "ReadSchema" in line:
            assert "data_record" not in line and "primary_key" not in line


def test_no_unpartitioned_window_over_the_outbox(spark, folder):
    for df in (E.export_batch(spark, folder), E.backlog_drain(spark, folder)):
        text = plan_text(df)
        assert "SinglePartition" not in text


@pytest.mark.parametrize("job", ["batch_decode", "ingest_new_rows", "ingest_audit", "ingest_run_log",
                                 "batch_header"])
def test_payloads_are_not_parsed_inside_pushed_filters(spark, folder, job):
    # A filter that parses JSON means the decode was copied below its projection
    # and every payload is parsed more than once.
    text = plan_text(getattr(I, job)(spark, folder))
    filters = [line for line in text.splitlines() if line.lstrip(" :+-").startswith("Filter")]
    assert not [line for line in filters if "from_json" in line]
