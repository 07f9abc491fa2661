-- Changes that may leave the outbox: at an end status, and the centre has them or something newer.
SELECT o.*,
       CASE WHEN o.change_uid IN (SELECT change_uid FROM inbox_log) THEN 'held' ELSE 'replaced' END AS reason
FROM outbox o JOIN replication_status s ON o.status_uid = s.status_uid
WHERE s.status IN (2, 3, 6)
  AND (o.change_uid IN (SELECT change_uid FROM inbox_log)
       OR EXISTS (SELECT 1 FROM inbox_log c
                  WHERE c.table_uid = o.table_uid AND lower(rtrim(c.primary_key, ' ')) = lower(rtrim(o.primary_key, ' '))
                    AND rtrim(o.primary_key, ' ') <> '' AND c.origin_seq > o.origin_seq))
