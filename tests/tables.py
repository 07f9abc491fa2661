"""Small replication tables built by the tests themselves.

All ids below are made up for the tests; ``uid(kind, n)`` spells a readable GUID.
"""

from __future__ import annotations

import datetime as dt
import os

from changerelay.schemas import TABLE_SCHEMAS


def uid(kind: int, n: int) -> str:
    return f"{kind:08x}-0000-0000-0000-{n:012x}"


STATUS = {code: uid(6, code) for code in range(1, 10)}
RUN_STATUS = {code: uid(7, code) for code in range(0, 4)}
TYPE = {code: uid(8, code) for code in range(1, 7)}
T1, T2 = uid(3, 1), uid(3, 2)
BRANCH = uid(2, 1)
BASE_DATE = dt.datetime(2025, 3, 1)


def change(n, seq=..., table=T1, key="K", status=1, branch=BRANCH, date=None, **extra):
    row = {
        "change_uid": uid(1, n), "origin_seq": n if seq is ... else seq, "table_uid": table,
        "primary_key": key, "data_record": '{"v": %d}' % n, "create_date": date or BASE_DATE + dt.timedelta(minutes=n),
        "create_user_id": 7, "branch_uid": branch, "logical_branch_uid": branch, "is_delete": False,
        "replication_type_uid": uid(4, 1), "station_only": False, "secondary_branch_uid": None,
        "station_uid": None, "status_uid": STATUS.get(status, uid(6, 99)),
    }
    row.update(extra)
    return row


def write_tables(spark, folder: str, **tables) -> str:
    """Write the given tables (lists of dicts) plus default lookups as <folder>/<name>.parquet."""
    defaults = {
        "branches": [{"branch_uid": BRANCH, "company_id": 1, "branch_code": "B1"},
                     {"branch_uid": uid(2, 2), "company_id": 2, "branch_code": "B2"}],
        "replication_status": [{"status_uid": u, "status": c, "name": f"s{c}"} for c, u in STATUS.items()],
        "tracking_status": [{"run_status_uid": u, "run_status": c, "name": f"r{c}"} for c, u in RUN_STATUS.items()],
        "interface_types": [{"interface_type_uid": u, "type_code": c, "name": f"t{c}"} for c, u in TYPE.items()],
        "interfaces": [{"interface_uid": uid(9, 14), "interface_type_uid": TYPE[4], "company_id": 1, "name": "sync 1"},
                       {"interface_uid": uid(9, 24), "interface_type_uid": TYPE[4], "company_id": 2, "name": "sync 2"}],
        "outbox": [], "inbox_log": [], "export_envelopes": [], "ack_envelopes": [], "tracking_runs": [],
        "link_telemetry": [], "link_settings": [],
    }
    defaults.update(tables)
    os.makedirs(folder, exist_ok=True)
    for name, rows in defaults.items():
        schema = TABLE_SCHEMAS[name]
        df = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
