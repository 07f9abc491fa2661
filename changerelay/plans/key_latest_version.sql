-- The newest version(s) of every natural key across the whole outbox.
WITH keyed AS (
  SELECT table_uid, lower(rtrim(primary_key, ' ')) AS key_norm, change_uid, primary_key, origin_seq, is_delete, create_date
  FROM outbox
  WHERE primary_key IS NOT NULL AND rtrim(primary_key, ' ') <> '' AND table_uid IS NOT NULL AND origin_seq IS NOT NULL
),
newest AS (SELECT table_uid, key_norm, max(origin_seq) AS mx FROM keyed GROUP BY table_uid, key_norm)
SELECT k.* FROM keyed k JOIN newest n ON k.table_uid = n.table_uid AND k.key_norm = n.key_norm AND k.origin_seq = n.mx
