-- Outbox changes at code 5 or 9 whose id never reached the centre.
SELECT b.company_id, o.change_uid, s.status, o.create_date, o.origin_seq
FROM outbox o
JOIN replication_status s ON o.status_uid = s.status_uid
LEFT JOIN branches b ON o.branch_uid = b.branch_uid
WHERE s.status IN (5, 9)
  AND NOT EXISTS (SELECT 1 FROM inbox_log i WHERE i.change_uid = o.change_uid)
