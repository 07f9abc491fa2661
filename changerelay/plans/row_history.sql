-- Every version of every replicated row with its period, by plain windows.
WITH versions AS (
  SELECT table_uid, lower(rtrim(primary_key, ' ')) AS key_norm, change_uid, is_delete, data_record, origin_seq,
         row_number() OVER w AS version, max(create_date) OVER w AS valid_from
  FROM outbox
  WHERE rtrim(primary_key, ' ') <> '' AND table_uid IS NOT NULL AND origin_seq IS NOT NULL
  WINDOW w AS (PARTITION BY table_uid, lower(rtrim(primary_key, ' ')) ORDER BY origin_seq, change_uid)
)
SELECT table_uid, key_norm, change_uid, is_delete, data_record, CAST(version AS INTEGER) AS version, valid_from,
       lead(valid_from) OVER (PARTITION BY table_uid, key_norm ORDER BY version) AS valid_to
FROM versions
