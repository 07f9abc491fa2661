-- Each company's oldest 200 in-flight (code 9) changes, offered at code 5, in send order.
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
)
SELECT company_id, change_uid, (SELECT min(status_uid) FROM replication_status WHERE status = 5) AS status_uid,
       CAST(row_number() OVER (PARTITION BY company_id ORDER BY origin_seq ASC NULLS FIRST, change_uid) AS INTEGER) AS pos
FROM inflight
