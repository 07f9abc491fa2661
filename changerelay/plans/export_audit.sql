-- Audit rows of one export tick at 2025-06-01 00:00:00: one per survivor whose company has an open run.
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
open_run AS (
  SELECT company_id, run_uid, create_date FROM (
    SELECT i.company_id, r.run_uid, r.create_date,
           row_number() OVER (PARTITION BY i.company_id ORDER BY r.create_date DESC, r.run_uid DESC) AS rn
    FROM tracking_runs r
    JOIN tracking_status ts ON r.run_status_uid = ts.run_status_uid
    JOIN interfaces i ON r.interface_uid = i.interface_uid
    JOIN interface_types it ON i.interface_type_uid = it.interface_type_uid
    WHERE ts.run_status = 1 AND it.type_code = 4)
  WHERE rn = 1
)
SELECT concat_ws('-', substr(h, 1, 8), substr(h, 9, 4), substr(h, 13, 4), substr(h, 17, 4), substr(h, 21, 12)) AS audit_uid, run_uid, change_uid, status_uid,
       CAST(NULL AS VARCHAR) AS error_code_uid, CAST(NULL AS VARCHAR) AS error_message,
       create_user_id, TIMESTAMP '2025-06-01 00:00:00' AS create_date
FROM (
  SELECT md5(concat_ws('|', 'export-audit', '2025-06-01 00:00:00.000000', r.run_uid, f.change_uid)) AS h,
         r.run_uid, f.change_uid, f.status_uid, f.create_user_id
  FROM flagged f JOIN open_run r ON f.company_id = r.company_id
  WHERE NOT f.superseded)
