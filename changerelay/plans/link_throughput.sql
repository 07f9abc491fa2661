-- Per link and day: transfers, changes attempted and delivered, seconds, batch sizes, and what the centre received.
WITH tr AS (
  SELECT DISTINCT * FROM link_telemetry WHERE kind = 'transfer'
),
sent AS (
  SELECT link_id, CAST(ts AS DATE) AS day, count(*) AS transfers, sum(attempted) AS attempted,
         sum(coalesce(succeeded, 0)) AS succeeded, sum(duration_s) AS seconds,
         min(attempted) AS min_batch, max(attempted) AS max_batch
  FROM tr GROUP BY 1, 2
),
env AS (
  SELECT DISTINCT batch_id, company_id, received_at, payload FROM export_envelopes
),
checked AS (
  SELECT *, coalesce(regexp_matches(payload, '^\s*[\[{]') AND json_valid(payload), false) AS is_valid FROM env
),
counted AS (
  SELECT company_id, CAST(received_at AS DATE) AS day,
         CASE WHEN NOT is_valid THEN 0
              WHEN regexp_matches(payload, '^\s*\{') THEN 1
              ELSE json_array_length(payload) END AS items
  FROM checked
),
per_company AS (
  SELECT company_id, day, count(*) AS batches, sum(items) AS changes FROM counted GROUP BY 1, 2
),
received AS (
  SELECT l.link_id, p.day, p.batches, p.changes
  FROM per_company p JOIN link_settings l ON l.company_id = p.company_id
),
both_sides AS (
  SELECT coalesce(a.link_id, r.link_id) AS link_id, coalesce(a.day, r.day) AS day,
         a.transfers, a.attempted, a.succeeded, a.seconds, a.min_batch, a.max_batch, r.batches, r.changes
  FROM sent a FULL OUTER JOIN received r ON a.link_id = r.link_id AND a.day = r.day
)
SELECT b.link_id, l.company_id, b.day,
       CAST(coalesce(b.transfers, 0) AS BIGINT) AS transfers,
       CAST(coalesce(b.attempted, 0) AS BIGINT) AS attempted,
       CAST(coalesce(b.succeeded, 0) AS BIGINT) AS succeeded,
       coalesce(b.seconds, 0.0) AS seconds,
       b.min_batch, b.max_batch,
       CAST(coalesce(b.batches, 0) AS BIGINT) AS batches,
       CAST(coalesce(b.changes, 0) AS BIGINT) AS changes
FROM both_sides b LEFT JOIN link_settings l ON l.link_id = b.link_id
