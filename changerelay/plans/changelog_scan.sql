-- The stored change log with its 15 columns, unchanged.
SELECT change_uid, origin_seq, table_uid, primary_key, data_record, create_date, create_user_id, branch_uid,
       logical_branch_uid, is_delete, replication_type_uid, station_only, secondary_branch_uid, station_uid, status_uid
FROM outbox
