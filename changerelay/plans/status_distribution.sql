-- Outbox changes counted by company and status code.
SELECT b.company_id, s.status, CAST(count(*) AS BIGINT) AS changes,
       CAST(count(*) FILTER (WHERE o.is_delete) AS BIGINT) AS deletes
FROM outbox o
LEFT JOIN branches b ON o.branch_uid = b.branch_uid
LEFT JOIN replication_status s ON o.status_uid = s.status_uid
GROUP BY b.company_id, s.status
