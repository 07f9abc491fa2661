"""Jobs on replicated rows, archives and delays against DuckDB formulations."""

import pytest

from changerelay.plans import archive, delays, replica
from changerelay.plans.context import read_sql
from tests.compare import assert_matches_sql

CASES = [(replica, "central_apply"), (replica, "row_history"), (replica, "replica_drift"), (archive, "outbox_archive"),
         (delays, "replication_lag"), (delays, "link_outages")]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_oracle(spark, duck, sf_dir, module, name):
    assert_matches_sql(getattr(module, name)(spark, sf_dir), duck, read_sql(name), name)
