-- Typed change rows of every valid batch, with the first value that failed to convert.
WITH env AS (
  SELECT DISTINCT batch_id, company_id, received_at, payload FROM export_envelopes
),
checked AS (
  SELECT *, coalesce(regexp_matches(payload, '^\s*[\[{]') AND json_valid(payload), false) AS is_valid FROM env
),
elements AS (
  SELECT c.batch_id, c.company_id, c.received_at, CAST(j.key AS INTEGER) + 1 AS pos, j.value AS elem, j.type AS etype
  FROM checked c,
       json_each(CASE WHEN NOT c.is_valid THEN '[]'
                      WHEN regexp_matches(c.payload, '^\s*\{') THEN '[' || c.payload || ']'
                      ELSE c.payload END) j
),
raw AS (
  SELECT *,
         json_extract_string(elem, '$.SSReplicationDataUID') AS r_change_uid,
         json_extract_string(elem, '$.OriginSequenceNumber') AS r_origin_seq,
         json_extract_string(elem, '$.SSTableUID') AS r_table_uid,
         json_extract_string(elem, '$.PrimaryKey') AS r_primary_key,
         json_extract_string(elem, '$.DataRecord') AS r_data_record,
         json_extract_string(elem, '$.CreateDate') AS r_create_date,
         json_extract_string(elem, '$.CreateUserUID') AS r_create_user_id,
         json_extract_string(elem, '$.MDBranchUID') AS r_branch_uid,
         json_extract_string(elem, '$.MDLogicalBranchUID') AS r_logical_branch_uid,
         json_extract_string(elem, '$.IsDelete') AS r_is_delete,
         json_extract_string(elem, '$.SSDataReplicationType') AS r_replication_type_uid,
         json_extract_string(elem, '$.IsOnlyToDisconnectedBuyingStation') AS r_station_only,
         json_extract_string(elem, '$.MDSecondaryBranchUID') AS r_secondary_branch_uid,
         json_extract_string(elem, '$.MDDisconnectedBuyingStationSourceUID') AS r_station_uid,
         json_extract_string(elem, '$.SSReplicationStatusUID') AS r_status_uid
  FROM elements
),
decoded AS (
  SELECT batch_id, company_id, received_at, CAST(pos AS INTEGER) AS pos,
         CASE WHEN etype = 'OBJECT' THEN CASE WHEN regexp_full_match(r_change_uid, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') THEN lower(r_change_uid) END END AS change_uid,
         CASE WHEN etype = 'OBJECT' THEN CASE WHEN regexp_full_match(r_origin_seq, '-?[0-9]+') THEN TRY_CAST(r_origin_seq AS BIGINT) END END AS origin_seq,
         CASE WHEN etype = 'OBJECT' THEN CASE WHEN regexp_full_match(r_table_uid, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') THEN lower(r_table_uid) END END AS table_uid,
         CASE WHEN etype = 'OBJECT' THEN r_primary_key END AS primary_key,
         CASE WHEN etype = 'OBJECT' THEN r_data_record END AS data_record,
         CASE WHEN etype = 'OBJECT' THEN CASE WHEN regexp_full_match(r_create_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,7})?') THEN TRY_CAST(left(r_create_date, 26) AS TIMESTAMP) END END AS create_date,
         CASE WHEN etype = 'OBJECT' THEN CASE WHEN regexp_full_match(r_create_user_id, '-?[0-9]+') THEN TRY_CAST(r_create_user_id AS INTEGER) END END AS create_user_id,
         CASE WHEN etype = 'OBJECT' THEN CASE WHEN regexp_full_match(r_branch_uid, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') THEN lower(r_branch_uid) END END AS branch_uid,
         CASE WHEN etype = 'OBJECT' THEN CASE WHEN regexp_full_match(r_logical_branch_uid, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') THEN lower(r_logical_branch_uid) END END AS logical_branch_uid,
         CASE WHEN etype = 'OBJECT' THEN CASE WHEN r_is_delete = 'true' THEN true WHEN r_is_delete = 'false' THEN false END END AS is_delete,
         CASE WHEN etype = 'OBJECT' THEN CASE WHEN regexp_full_match(r_replication_type_uid, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') THEN lower(r_replication_type_uid) END END AS replication_type_uid,
         CASE WHEN etype = 'OBJECT' THEN CASE WHEN r_station_only = 'true' THEN true WHEN r_station_only = 'false' THEN false END END AS station_only,
         CASE WHEN etype = 'OBJECT' THEN CASE WHEN regexp_full_match(r_secondary_branch_uid, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') THEN lower(r_secondary_branch_uid) END END AS secondary_branch_uid,
         CASE WHEN etype = 'OBJECT' THEN CASE WHEN regexp_full_match(r_station_uid, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') THEN lower(r_station_uid) END END AS station_uid,
         CASE WHEN etype = 'OBJECT' THEN CASE WHEN regexp_full_match(r_status_uid, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') THEN lower(r_status_uid) END END AS status_uid,
         CASE WHEN etype <> 'OBJECT' THEN 'element'
              WHEN r_change_uid IS NOT NULL AND (CASE WHEN regexp_full_match(r_change_uid, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') THEN lower(r_change_uid) END) IS NULL THEN 'change_uid'
              WHEN r_origin_seq IS NOT NULL AND (CASE WHEN regexp_full_match(r_origin_seq, '-?[0-9]+') THEN TRY_CAST(r_origin_seq AS BIGINT) END) IS NULL THEN 'origin_seq'
              WHEN r_table_uid IS NOT NULL AND (CASE WHEN regexp_full_match(r_table_uid, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') THEN lower(r_table_uid) END) IS NULL THEN 'table_uid'
              WHEN r_primary_key IS NOT NULL AND (r_primary_key) IS NULL THEN 'primary_key'
              WHEN r_data_record IS NOT NULL AND (r_data_record) IS NULL THEN 'data_record'
              WHEN r_create_date IS NOT NULL AND (CASE WHEN regexp_full_match(r_create_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,7})?') THEN TRY_CAST(left(r_create_date, 26) AS TIMESTAMP) END) IS NULL THEN 'create_date'
              WHEN r_create_user_id IS NOT NULL AND (CASE WHEN regexp_full_match(r_create_user_id, '-?[0-9]+') THEN TRY_CAST(r_create_user_id AS INTEGER) END) IS NULL THEN 'create_user_id'
              WHEN r_branch_uid IS NOT NULL AND (CASE WHEN regexp_full_match(r_branch_uid, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') THEN lower(r_branch_uid) END) IS NULL THEN 'branch_uid'
              WHEN r_logical_branch_uid IS NOT NULL AND (CASE WHEN regexp_full_match(r_logical_branch_uid, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') THEN lower(r_logical_branch_uid) END) IS NULL THEN 'logical_branch_uid'
              WHEN r_is_delete IS NOT NULL AND (CASE WHEN r_is_delete = 'true' THEN true WHEN r_is_delete = 'false' THEN false END) IS NULL THEN 'is_delete'
              WHEN r_replication_type_uid IS NOT NULL AND (CASE WHEN regexp_full_match(r_replication_type_uid, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') THEN lower(r_replication_type_uid) END) IS NULL THEN 'replication_type_uid'
              WHEN r_station_only IS NOT NULL AND (CASE WHEN r_station_only = 'true' THEN true WHEN r_station_only = 'false' THEN false END) IS NULL THEN 'station_only'
              WHEN r_secondary_branch_uid IS NOT NULL AND (CASE WHEN regexp_full_match(r_secondary_branch_uid, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') THEN lower(r_secondary_branch_uid) END) IS NULL THEN 'secondary_branch_uid'
              WHEN r_station_uid IS NOT NULL AND (CASE WHEN regexp_full_match(r_station_uid, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') THEN lower(r_station_uid) END) IS NULL THEN 'station_uid'
              WHEN r_status_uid IS NOT NULL AND (CASE WHEN regexp_full_match(r_status_uid, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') THEN lower(r_status_uid) END) IS NULL THEN 'status_uid'
         END AS bad_field
  FROM raw
),
usable AS (
  SELECT * FROM decoded WHERE change_uid IS NOT NULL AND change_uid <> '00000000-0000-0000-0000-000000000000'
),
outcome AS (
  SELECT c.batch_id, c.company_id, c.received_at,
         CASE WHEN NOT c.is_valid THEN 0
              WHEN EXISTS (SELECT 1 FROM decoded d WHERE d.batch_id = c.batch_id AND d.bad_field IS NOT NULL) THEN 2
              ELSE 1 END AS error_id,
         EXISTS (SELECT 1 FROM usable u WHERE u.batch_id = c.batch_id) AS has_usable
  FROM checked c
),
accepted AS (
  SELECT u.* FROM usable u JOIN outcome o ON u.batch_id = o.batch_id WHERE o.error_id = 1
)
SELECT batch_id, pos, change_uid, origin_seq, table_uid, primary_key, data_record, create_date, create_user_id, branch_uid, logical_branch_uid, is_delete, replication_type_uid, station_only, secondary_branch_uid, station_uid, status_uid, bad_field FROM decoded
