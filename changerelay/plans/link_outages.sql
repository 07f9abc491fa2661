-- Unbroken runs of failed probes of each link, and the changes its company made meanwhile.
WITH probes AS (
  SELECT DISTINCT link_id, seq, ts, coalesce(ok AND seconds > 0.001 AND bytes > 0, false) AS works FROM link_telemetry WHERE kind = 'probe'
),
numbered AS (
  SELECT *, coalesce(sum(CAST(works AS INTEGER)) OVER (PARTITION BY link_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run FROM probes
),
runs AS (
  SELECT link_id, min(seq) FILTER (WHERE NOT works) AS first_seq, arg_min(ts, seq) FILTER (WHERE NOT works) AS start_ts,
         count(*) FILTER (WHERE NOT works) AS failed, max(ts) FILTER (WHERE works) AS end_ts
  FROM numbered GROUP BY link_id, run HAVING count(*) FILTER (WHERE NOT works) > 0
)
SELECT r.link_id, s.company_id, r.first_seq, r.start_ts, r.end_ts, r.failed,
       (SELECT count(*) FROM outbox o JOIN branches b ON o.branch_uid = b.branch_uid
        WHERE b.company_id = s.company_id AND o.create_date >= r.start_ts AND (r.end_ts IS NULL OR o.create_date < r.end_ts)) AS changes
FROM runs r LEFT JOIN link_settings s ON r.link_id = s.link_id
