-- Compares all changes to a row in pairs.
WITH arrivals AS (SELECT change_uid, min(received_at) AS arrived FROM inbox_log GROUP BY change_uid),
changes AS (
  SELECT o.change_uid, o.table_uid, lower(rtrim(o.primary_key, ' ')) AS key_norm, o.branch_uid, o.create_date, a.arrived
  FROM outbox o LEFT JOIN arrivals a USING (change_uid)
  WHERE rtrim(o.primary_key, ' ') <> '' AND o.table_uid IS NOT NULL AND o.create_date IS NOT NULL AND o.branch_uid IS NOT NULL
    AND NOT (a.arrived IS NULL AND o.status_uid IN (SELECT status_uid FROM replication_status WHERE status = 6))
)
SELECT b.change_uid, b.table_uid, b.key_norm, b.branch_uid, b.create_date, count(*) AS unseen
FROM changes b JOIN changes a ON a.table_uid = b.table_uid AND a.key_norm = b.key_norm AND a.branch_uid <> b.branch_uid
  AND a.create_date < b.create_date AND (a.arrived IS NULL OR a.arrived > b.create_date)
GROUP BY ALL
