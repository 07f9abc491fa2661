-- Handshake requests and replies shredded into (change id, status id) rows.
WITH checked AS (
  SELECT *, coalesce(regexp_matches(payload, '^\s*[\[{]') AND json_valid(payload), false) AS is_valid
  FROM ack_envelopes
),
elements AS (
  SELECT c.batch_id, c.direction, c.received_at, c.company_id, CAST(j.key AS INTEGER) + 1 AS pos, j.value AS elem,
         j.type AS etype
  FROM checked c,
       json_each(CASE WHEN NOT c.is_valid THEN '[]'
                      WHEN regexp_matches(c.payload, '^\s*\{') THEN '[' || c.payload || ']'
                      ELSE c.payload END) j
),
raw AS (
  SELECT *,
         coalesce(json_extract_string(elem, '$.SSReplicationDataUID'), json_extract_string(elem, '$.ssReplicationDataUID')) AS r_id,
         coalesce(json_extract_string(elem, '$.SSReplicationStatusUID'), json_extract_string(elem, '$.ssReplicationStatusUID')) AS r_status
  FROM elements
),
typed AS (
  SELECT batch_id, direction, received_at, company_id, CAST(pos AS INTEGER) AS pos,
         CASE WHEN etype = 'OBJECT' AND regexp_full_match(r_id, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') THEN lower(r_id) END AS change_uid,
         CASE WHEN etype = 'OBJECT' AND regexp_full_match(r_status, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') THEN lower(r_status) END AS status_uid,
         (etype <> 'OBJECT'
          OR (r_id IS NOT NULL AND NOT regexp_full_match(r_id, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}'))
          OR (r_status IS NOT NULL AND NOT regexp_full_match(r_status, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}'))) AS bad
  FROM raw
),
good AS (
  SELECT t.* FROM typed t WHERE NOT EXISTS (SELECT 1 FROM typed b WHERE b.batch_id = t.batch_id AND b.bad)
),
usable AS (
  SELECT * FROM good WHERE change_uid IS NOT NULL AND change_uid <> '00000000-0000-0000-0000-000000000000'
)
SELECT batch_id, direction, pos, change_uid, status_uid FROM good
