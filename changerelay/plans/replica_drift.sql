-- Keys whose newest version differs between outbox and central log.
WITH source AS (
  SELECT o.table_uid, lower(rtrim(o.primary_key, ' ')) AS key_norm, o.origin_seq, o.is_delete, o.data_record,
         coalesce(s.status IN (1, 9) AND b.branch_uid IS NOT NULL, false) AS sendable
  FROM outbox o LEFT JOIN branches b ON o.branch_uid = b.branch_uid LEFT JOIN replication_status s ON o.status_uid = s.status_uid
  WHERE rtrim(o.primary_key, ' ') <> '' AND o.table_uid IS NOT NULL AND o.origin_seq IS NOT NULL
),
centre AS (
  SELECT table_uid, lower(rtrim(primary_key, ' ')) AS key_norm, origin_seq, is_delete, data_record
  FROM inbox_log WHERE rtrim(primary_key, ' ') <> '' AND table_uid IS NOT NULL AND origin_seq IS NOT NULL
),
a AS (SELECT table_uid, key_norm, max(origin_seq) AS source_seq, max(CASE WHEN sendable THEN origin_seq END) AS sendable_seq FROM source GROUP BY ALL),
b AS (SELECT table_uid, key_norm, max(origin_seq) AS centre_seq FROM centre GROUP BY ALL),
same AS (
  SELECT DISTINCT s.table_uid, s.key_norm, s.origin_seq FROM source s JOIN centre c
  ON s.table_uid = c.table_uid AND s.key_norm = c.key_norm AND s.origin_seq = c.origin_seq
     AND s.is_delete IS NOT DISTINCT FROM c.is_delete AND s.data_record IS NOT DISTINCT FROM c.data_record
)
SELECT coalesce(a.table_uid, b.table_uid) AS table_uid, coalesce(a.key_norm, b.key_norm) AS key_norm, source_seq, centre_seq,
       CASE WHEN centre_seq IS NULL THEN 'missing' WHEN source_seq IS NULL THEN 'extra' WHEN centre_seq < source_seq THEN 'behind'
            WHEN centre_seq > source_seq THEN 'ahead' ELSE 'different' END AS state,
       coalesce(sendable_seq > centre_seq, centre_seq IS NULL AND sendable_seq IS NOT NULL) AS on_its_way
FROM a FULL JOIN b ON a.table_uid = b.table_uid AND a.key_norm = b.key_norm
WHERE source_seq IS DISTINCT FROM centre_seq
   OR NOT EXISTS (SELECT 1 FROM same WHERE same.table_uid = a.table_uid AND same.key_norm = a.key_norm AND same.origin_seq = a.source_seq)
