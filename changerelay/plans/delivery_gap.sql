-- Per company, how source statuses and central presence disagree.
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
),
per_company AS (
  SELECT company_id, count(*) AS changes,
         count(*) FILTER (WHERE source_status = 9) AS in_flight,
         count(*) FILTER (WHERE source_status = 9 AND at_centre) AS in_flight_at_centre,
         count(*) FILTER (WHERE source_status IN (5, 9) AND NOT at_centre) AS lost,
         count(*) FILTER (WHERE source_status = 2 AND NOT at_centre) AS sent_missing,
         count(*) FILTER (WHERE source_status = 1 AND at_centre) AS resent_held,
         0 AS central_only
  FROM delivery GROUP BY company_id
),
only_centre AS (
  SELECT CAST(NULL AS INTEGER) AS company_id, 0 AS changes, 0 AS in_flight, 0 AS in_flight_at_centre, 0 AS lost,
         0 AS sent_missing, 0 AS resent_held, count(DISTINCT i.change_uid) AS central_only
  FROM inbox_log i WHERE NOT EXISTS (SELECT 1 FROM outbox o WHERE o.change_uid = i.change_uid)
  HAVING count(DISTINCT i.change_uid) > 0
)
SELECT company_id, CAST(sum(changes) AS BIGINT) AS changes, CAST(sum(in_flight) AS BIGINT) AS in_flight,
       CAST(sum(in_flight_at_centre) AS BIGINT) AS in_flight_at_centre, CAST(sum(lost) AS BIGINT) AS lost,
       CAST(sum(sent_missing) AS BIGINT) AS sent_missing, CAST(sum(resent_held) AS BIGINT) AS resent_held,
       CAST(sum(central_only) AS BIGINT) AS central_only
FROM (SELECT * FROM per_company UNION ALL SELECT * FROM only_centre)
GROUP BY company_id
