-- Send position of each claimed change: sequence order, then id.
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
)
SELECT change_uid, company_id, origin_seq,
       CAST(row_number() OVER (PARTITION BY company_id ORDER BY origin_seq ASC NULLS FIRST, change_uid) AS INTEGER) AS pos
FROM claimed
