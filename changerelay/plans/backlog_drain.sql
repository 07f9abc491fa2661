-- The whole ready backlog cut into batches of 200 per company, compacted per batch.
WITH ready AS (
  SELECT o.change_uid, o.origin_seq, o.table_uid, o.primary_key, o.data_record, o.create_date, o.create_user_id, o.branch_uid, o.logical_branch_uid, o.is_delete, o.replication_type_uid, o.station_only, o.secondary_branch_uid, o.station_uid, o.status_uid, b.company_id
  FROM outbox o
  JOIN branches b ON o.branch_uid = b.branch_uid
  JOIN replication_status s ON o.status_uid = s.status_uid
  WHERE s.status = 1
),
numbered AS (
  SELECT r.*, CAST((row_number() OVER (PARTITION BY company_id
      ORDER BY create_date ASC NULLS FIRST, origin_seq ASC NULLS FIRST, change_uid) - 1) // 200 + 1 AS INTEGER) AS batch_no
  FROM ready r
),
key_max AS (
  SELECT company_id, batch_no, table_uid, lower(rtrim(primary_key, ' ')) AS k, max(origin_seq) AS mx
  FROM numbered
  WHERE primary_key IS NOT NULL AND rtrim(primary_key, ' ') <> ''
  GROUP BY company_id, batch_no, table_uid, lower(rtrim(primary_key, ' '))
),
kept AS (
  SELECT n.* FROM numbered n
  LEFT JOIN key_max m
    ON m.company_id = n.company_id AND m.batch_no = n.batch_no AND m.table_uid = n.table_uid
   AND m.k = lower(rtrim(n.primary_key, ' '))
   AND n.primary_key IS NOT NULL AND rtrim(n.primary_key, ' ') <> ''
  WHERE NOT coalesce(m.mx IS NOT NULL AND n.origin_seq < m.mx, false)
)
SELECT *, CAST(row_number() OVER (PARTITION BY company_id, batch_no
    ORDER BY origin_seq ASC NULLS FIRST, change_uid) AS INTEGER) AS pos
FROM kept
