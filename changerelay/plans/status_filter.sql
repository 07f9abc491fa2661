-- Changes whose status uid maps to code 1.
SELECT o.change_uid, o.origin_seq, o.table_uid, o.primary_key, o.data_record, o.create_date, o.create_user_id, o.branch_uid, o.logical_branch_uid, o.is_delete, o.replication_type_uid, o.station_only, o.secondary_branch_uid, o.station_uid, o.status_uid
FROM outbox o JOIN replication_status s ON o.status_uid = s.status_uid
WHERE s.status = 1
