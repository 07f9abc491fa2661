-- Every change's status uid and its code, NULL for unknown uids.
SELECT o.change_uid, o.status_uid, s.status
FROM outbox o LEFT JOIN replication_status s ON o.status_uid = s.status_uid
