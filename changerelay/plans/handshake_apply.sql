-- Outbox statuses after storing one handshake tick's answers.
WITH inflight AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT o.change_uid, o.origin_seq, o.status_uid, b.company_id,
           row_number() OVER (PARTITION BY b.company_id
             ORDER BY o.create_date ASC NULLS FIRST, o.origin_seq ASC NULLS FIRST, o.change_uid) AS rn
    FROM outbox o
    JOIN branches b ON o.branch_uid = b.branch_uid
    JOIN replication_status s ON o.status_uid = s.status_uid
    WHERE s.status = 9)
  WHERE rn <= 200
),
centre AS (
  SELECT change_uid, status_uid FROM (
    SELECT change_uid, status_uid, row_number() OVER (PARTITION BY change_uid ORDER BY central_seq DESC) AS rn
    FROM inbox_log)
  WHERE rn = 1
),
answered AS (
  SELECT i.company_id, i.change_uid, i.status_uid AS old_status_uid,
         CASE WHEN c.change_uid IS NULL THEN (SELECT min(status_uid) FROM replication_status WHERE status = 1)
              WHEN cs.status = 5 THEN (SELECT min(status_uid) FROM replication_status WHERE status = 2)
              ELSE c.status_uid END AS status_uid
  FROM inflight i
  LEFT JOIN centre c ON i.change_uid = c.change_uid
  LEFT JOIN replication_status cs ON c.status_uid = cs.status_uid
)
SELECT o.change_uid, coalesce(a.status_uid, o.status_uid) AS status_uid
FROM outbox o LEFT JOIN answered a ON o.change_uid = a.change_uid
