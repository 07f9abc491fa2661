-- Whether each outbox change reached the centre, and at which status.
WITH delivery AS (
  SELECT o.change_uid, b.company_id, s.status AS source_status,
         (c.change_uid IS NOT NULL) AS at_centre, cs.status AS centre_status
  FROM outbox o
  LEFT JOIN branches b ON o.branch_uid = b.branch_uid
  LEFT JOIN replication_status s ON o.status_uid = s.status_uid
  LEFT JOIN (
    SELECT change_uid, status_uid FROM (
      SELECT change_uid, status_uid, row_number() OVER (PARTITION BY change_uid ORDER BY central_seq DESC) AS rn
      FROM inbox_log) WHERE rn = 1) c ON o.change_uid = c.change_uid
  LEFT JOIN replication_status cs ON c.status_uid = cs.status_uid
)
SELECT * FROM delivery
