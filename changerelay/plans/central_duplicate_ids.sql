-- Change ids stored more than once at the centre.
WITH coded AS (
  SELECT i.change_uid, i.central_seq, s.status
  FROM inbox_log i LEFT JOIN replication_status s ON i.status_uid = s.status_uid
),
last_copy AS (
  SELECT change_uid, status FROM (
    SELECT change_uid, status, row_number() OVER (PARTITION BY change_uid ORDER BY central_seq DESC) AS rn FROM coded)
  WHERE rn = 1
)
SELECT c.change_uid, CAST(count(*) AS BIGINT) AS copies, min(c.central_seq) AS first_seq, max(c.central_seq) AS last_seq,
       CAST(count(DISTINCT coalesce(c.status, -2147483648)) AS BIGINT) AS statuses, any_value(l.status) AS last_status
FROM coded c JOIN last_copy l ON c.change_uid = l.change_uid
GROUP BY c.change_uid
HAVING count(*) > 1
