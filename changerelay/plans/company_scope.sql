-- Every change with the company of its branch; unknown and NULL branches drop out.
SELECT o.change_uid, o.origin_seq, o.table_uid, o.primary_key, o.data_record, o.create_date, o.create_user_id, o.branch_uid, o.logical_branch_uid, o.is_delete, o.replication_type_uid, o.station_only, o.secondary_branch_uid, o.station_uid, o.status_uid, b.company_id
FROM outbox o JOIN branches b ON o.branch_uid = b.branch_uid
