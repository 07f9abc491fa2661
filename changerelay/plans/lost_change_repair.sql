-- Outbox statuses with stranded changes (code 5, absent at the centre) back at code 1.
SELECT o.change_uid,
       CASE WHEN s.status = 5 AND NOT EXISTS (SELECT 1 FROM inbox_log i WHERE i.change_uid = o.change_uid)
            THEN (SELECT min(status_uid) FROM replication_status WHERE status = 1)
            ELSE o.status_uid END AS status_uid
FROM outbox o LEFT JOIN replication_status s ON o.status_uid = s.status_uid
