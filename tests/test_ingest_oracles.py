"""Wire and ingest jobs against DuckDB formulations built on its own JSON functions."""

import pytest

from changerelay.plans import ingest as I

CASES = [
    "payload_validate", "batch_decode", "nil_id_filter", "nil_to_null", "empty_batch_filter", "ingest_outcome",
    "batch_header", "ingest_new_rows", "ingest_resequence", "ingest_batch", "ingest_run_log", "ingest_audit",
    "ingest_replay_audit",
]


def test_replay_audit_accounts_for_every_usable_row(spark, sf_dir):
    audit = I.ingest_replay_audit(spark, sf_dir)
    totals = audit.agg({"inserted": "sum", "usable_rows": "sum"}).first()
    assert totals["sum(inserted)"] == I.ingest_new_rows(spark, sf_dir).count()
    assert totals["sum(usable_rows)"] == I.ingest_audit(spark, sf_dir).count()
    assert audit.where("repeated < 0 OR already_held < 0 OR inserted < 0").count() == 0
    assert audit.count() == audit.select("batch_id").distinct().count()
