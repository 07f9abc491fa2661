-- The replicated rows that the central log leads to: each key's newest version, unless it is a delete.
WITH ranked AS (
  SELECT *, lower(rtrim(primary_key, ' ')) AS key_norm,
         row_number() OVER (PARTITION BY table_uid, lower(rtrim(primary_key, ' ')) ORDER BY origin_seq DESC, central_seq DESC) AS place
  FROM inbox_log
  WHERE rtrim(primary_key, ' ') <> '' AND table_uid IS NOT NULL AND origin_seq IS NOT NULL
)
SELECT table_uid, key_norm, primary_key, data_record, branch_uid, change_uid, origin_seq
FROM ranked WHERE place = 1 AND NOT is_delete
