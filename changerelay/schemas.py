"""Fixed schemas of the change log and of its satellite tables.

Nothing is ever inferred: every table is read with the schema declared here,
so a missing column comes back NULL and an extra column is dropped.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nil GUID means "no value" on the wire and in the logs.
NIL_UID = "00000000-0000-0000-0000-000000000000"

# Change status codes.
READY_TO_SEND = 1
SENT = 2
SYNCHRONIZED = 3
SENT_ERROR = 4
READY_TO_PROCESS = 5
PROCESSED = 6
RECEIVE_ERROR = 7
PROCESS_ERROR = 8
MARK_SENT = 9

# Run status codes of the interface run log.
RUN_FAILED = 0
RUN_IN_PROGRESS = 1
RUN_SUCCESS = 2
RUN_NO_DATA = 3

# Interface type code of the synchronization interface.
SYNC_INTERFACE_TYPE = 4

# The 15 columns of a change, in wire order.
CHANGE_FIELDS: list[tuple[str, T.DataType]] = [
    ("change_uid", T.StringType()),
    ("origin_seq", T.LongType()),
    ("table_uid", T.StringType()),
    ("primary_key", T.StringType()),
    ("data_record", T.StringType()),
    ("create_date", T.TimestampNTZType()),
    ("create_user_id", T.IntegerType()),
    ("branch_uid", T.StringType()),
    ("logical_branch_uid", T.StringType()),
    ("is_delete", T.BooleanType()),
    ("replication_type_uid", T.StringType()),
    ("station_only", T.BooleanType()),
    ("secondary_branch_uid", T.StringType()),
    ("station_uid", T.StringType()),
    ("status_uid", T.StringType()),
]
CHANGE_COLUMNS = [name for name, _ in CHANGE_FIELDS]
CHANGE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CHANGE_FIELDS])

# JSON key of each change column on the wire, in the same order as CHANGE_FIELDS.
WIRE_KEYS = [
    "SSReplicationDataUID",
    "OriginSequenceNumber",
    "SSTableUID",
    "PrimaryKey",
    "DataRecord",
    "CreateDate",
    "CreateUserUID",
    "MDBranchUID",
    "MDLogicalBranchUID",
    "IsDelete",
    "SSDataReplicationType",
    "IsOnlyToDisconnectedBuyingStation",
    "MDSecondaryBranchUID",
    "MDDisconnectedBuyingStationSourceUID",
    "SSReplicationStatusUID",
]
WIRE_NAME = dict(zip(CHANGE_COLUMNS, WIRE_KEYS))

GUID_COLUMNS = [
    "change_uid", "table_uid", "branch_uid", "logical_branch_uid", "replication_type_uid",
    "secondary_branch_uid", "station_uid", "status_uid",
]

# Handshake acknowledgement keys: requests use the first spelling, replies the second.
ACK_ID_KEYS = ("SSReplicationDataUID", "ssReplicationDataUID")
ACK_STATUS_KEYS = ("SSReplicationStatusUID", "ssReplicationStatusUID")


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


OUTBOX_SCHEMA = CHANGE_SCHEMA

INBOX_SCHEMA = _struct(
    [("change_uid", T.StringType()), ("central_seq", T.LongType())]
    + CHANGE_FIELDS[1:]
    + [("received_at", T.TimestampNTZType())]
)

EXPORT_ENVELOPE_SCHEMA = _struct([
    ("batch_id", T.StringType()),
    ("company_id", T.IntegerType()),
    ("received_at", T.TimestampNTZType()),
    ("payload", T.StringType()),
])

ACK_ENVELOPE_SCHEMA = _struct([
    ("batch_id", T.StringType()),
    ("company_id", T.IntegerType()),
    ("direction", T.StringType()),
    ("received_at", T.TimestampNTZType()),
    ("payload", T.StringType()),
])

TRACKING_RUN_SCHEMA = _struct([
    ("run_uid", T.StringType()),
    ("interface_uid", T.StringType()),
    ("branch_uid", T.StringType()),
    ("station_uid", T.StringType()),
    ("run_status_uid", T.StringType()),
    ("error_message", T.StringType()),
    ("create_user_id", T.IntegerType()),
    ("create_date", T.TimestampNTZType()),
])

TELEMETRY_SCHEMA = _struct([
    ("link_id", T.LongType()),
    ("seq", T.LongType()),
    ("ts", T.TimestampNTZType()),
    ("kind", T.StringType()),
    ("bytes", T.LongType()),
    ("seconds", T.DoubleType()),
    ("ok", T.BooleanType()),
    ("duration_s", T.DoubleType()),
    ("attempted", T.IntegerType()),
    ("succeeded", T.IntegerType()),
])

BRANCH_SCHEMA = _struct([
    ("branch_uid", T.StringType()),
    ("company_id", T.IntegerType()),
    ("branch_code", T.StringType()),
])

STATUS_SCHEMA = _struct([
    ("status_uid", T.StringType()),
    ("status", T.IntegerType()),
    ("name", T.StringType()),
])

RUN_STATUS_SCHEMA = _struct([
    ("run_status_uid", T.StringType()),
    ("run_status", T.IntegerType()),
    ("name", T.StringType()),
])

INTERFACE_TYPE_SCHEMA = _struct([
    ("interface_type_uid", T.StringType()),
    ("type_code", T.IntegerType()),
    ("name", T.StringType()),
])

INTERFACE_SCHEMA = _struct([
    ("interface_uid", T.StringType()),
    ("interface_type_uid", T.StringType()),
    ("company_id", T.IntegerType()),
    ("name", T.StringType()),
])

LINK_SETTINGS_SCHEMA = _struct([
    ("link_id", T.LongType()),
    ("company_id", T.IntegerType()),
    ("target_s", T.DoubleType()),
    ("min_count", T.IntegerType()),
    ("max_count", T.IntegerType()),
    ("initial_count", T.IntegerType()),
    ("decrease", T.DoubleType()),
    ("step", T.DoubleType()),
    ("threshold", T.DoubleType()),
    ("over_ratio", T.DoubleType()),
    ("under_ratio", T.DoubleType()),
    ("speed_alpha", T.DoubleType()),
    ("duration_alpha", T.DoubleType()),
])

STATUS_LABEL_SCHEMA = _struct([
    ("label_uid", T.StringType()),
    ("status_uid", T.StringType()),
    ("language_uid", T.StringType()),
    ("name", T.StringType()),
    ("description", T.StringType()),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "outbox": OUTBOX_SCHEMA,
    "inbox_log": INBOX_SCHEMA,
    "export_envelopes": EXPORT_ENVELOPE_SCHEMA,
    "ack_envelopes": ACK_ENVELOPE_SCHEMA,
    "tracking_runs": TRACKING_RUN_SCHEMA,
    "link_telemetry": TELEMETRY_SCHEMA,
    "branches": BRANCH_SCHEMA,
    "replication_status": STATUS_SCHEMA,
    "tracking_status": RUN_STATUS_SCHEMA,
    "interface_types": INTERFACE_TYPE_SCHEMA,
    "interfaces": INTERFACE_SCHEMA,
    "link_settings": LINK_SETTINGS_SCHEMA,
}

# Fixed-size lookup tables: small by construction, so they may be broadcast
# once their row count has been checked.
DIMENSION_TABLES = (
    "branches", "replication_status", "tracking_status", "interface_types", "interfaces",
    "link_settings",
)
