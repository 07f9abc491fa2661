-- Every outbox change's status after one round: export (200 per company), ingest of the sent
-- batches at the centre, then the handshake (200 per company) against the updated centre.
WITH ready AS (
  SELECT o.change_uid, o.origin_seq, o.table_uid, o.primary_key, o.data_record, o.create_date, o.create_user_id, o.branch_uid, o.logical_branch_uid, o.is_delete, o.replication_type_uid, o.station_only, o.secondary_branch_uid, o.station_uid, o.status_uid, b.company_id
  FROM outbox o
  JOIN branches b ON o.branch_uid = b.branch_uid
  JOIN replication_status s ON o.status_uid = s.status_uid
  WHERE s.status = 1
),
claimed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.*, row_number() OVER (PARTITION BY company_id
      ORDER BY create_date ASC NULLS FIRST, origin_seq ASC NULLS FIRST, change_uid) AS rn
    FROM ready r)
  WHERE rn <= 200
),
key_max AS (
  SELECT company_id, table_uid, lower(rtrim(primary_key, ' ')) AS k, max(origin_seq) AS mx
  FROM claimed
  WHERE primary_key IS NOT NULL AND rtrim(primary_key, ' ') <> ''
  GROUP BY company_id, table_uid, lower(rtrim(primary_key, ' '))
),
flagged AS (
  SELECT c.*, coalesce(m.mx IS NOT NULL AND c.origin_seq < m.mx, false) AS superseded
  FROM claimed c
  LEFT JOIN key_max m
    ON m.company_id = c.company_id AND m.table_uid = c.table_uid
   AND m.k = lower(rtrim(c.primary_key, ' '))
   AND c.primary_key IS NOT NULL AND rtrim(c.primary_key, ' ') <> ''
),
outbox1 AS (
  SELECT o.change_uid, o.branch_uid, o.create_date, o.origin_seq,
         CASE WHEN f.change_uid IS NULL THEN o.status_uid
              WHEN f.superseded THEN (SELECT min(status_uid) FROM replication_status WHERE status = 6)
              ELSE (SELECT min(status_uid) FROM replication_status WHERE status = 9) END AS status_uid
  FROM outbox o LEFT JOIN flagged f ON o.change_uid = f.change_uid
),
sent AS (SELECT * FROM flagged WHERE NOT superseded),
failed_companies AS (SELECT DISTINCT company_id FROM sent WHERE (change_uid IS NOT NULL AND NOT regexp_full_match(change_uid, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}')) OR (table_uid IS NOT NULL AND NOT regexp_full_match(table_uid, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}')) OR (branch_uid IS NOT NULL AND NOT regexp_full_match(branch_uid, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}')) OR (logical_branch_uid IS NOT NULL AND NOT regexp_full_match(logical_branch_uid, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}')) OR (replication_type_uid IS NOT NULL AND NOT regexp_full_match(replication_type_uid, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}')) OR (secondary_branch_uid IS NOT NULL AND NOT regexp_full_match(secondary_branch_uid, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}')) OR (station_uid IS NOT NULL AND NOT regexp_full_match(station_uid, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}')) OR (status_uid IS NOT NULL AND NOT regexp_full_match(status_uid, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}'))),
inserted AS (
  SELECT DISTINCT lower(s.change_uid) AS change_uid FROM sent s
  WHERE s.company_id NOT IN (SELECT company_id FROM failed_companies)
    AND lower(s.change_uid) <> '00000000-0000-0000-0000-000000000000'
    AND NOT EXISTS (SELECT 1 FROM inbox_log i WHERE i.change_uid = lower(s.change_uid))
),
centre AS (
  SELECT change_uid, status_uid FROM (
    SELECT change_uid, status_uid, row_number() OVER (PARTITION BY change_uid ORDER BY central_seq DESC) AS rn
    FROM inbox_log)
  WHERE rn = 1
  UNION ALL
  SELECT change_uid, (SELECT min(status_uid) FROM replication_status WHERE status = 5) FROM inserted
),
inflight AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT o.change_uid, b.company_id,
           row_number() OVER (PARTITION BY b.company_id
             ORDER BY o.create_date ASC NULLS FIRST, o.origin_seq ASC NULLS FIRST, o.change_uid) AS rn
    FROM outbox1 o
    JOIN branches b ON o.branch_uid = b.branch_uid
    JOIN replication_status s ON o.status_uid = s.status_uid
    WHERE s.status = 9)
  WHERE rn <= 200
),
answered AS (
  SELECT i.change_uid,
         CASE WHEN c.change_uid IS NULL THEN (SELECT min(status_uid) FROM replication_status WHERE status = 1)
              WHEN cs.status = 5 THEN (SELECT min(status_uid) FROM replication_status WHERE status = 2)
              ELSE c.status_uid END AS status_uid
  FROM inflight i
  LEFT JOIN centre c ON i.change_uid = c.change_uid
  LEFT JOIN replication_status cs ON c.status_uid = cs.status_uid
)
SELECT o.change_uid, coalesce(a.status_uid, o.status_uid) AS status_uid
FROM outbox1 o LEFT JOIN answered a ON o.change_uid = a.change_uid
