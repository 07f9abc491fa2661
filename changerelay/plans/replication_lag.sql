-- How long changes take to reach the centre, per company and day of change.
WITH arrived AS (SELECT change_uid, min(received_at) AS arrived_at FROM inbox_log GROUP BY change_uid),
lags AS (
  SELECT b.company_id, CAST(o.create_date AS DATE) AS day, a.arrived_at, date_diff('microsecond', o.create_date, a.arrived_at) AS lag
  FROM outbox o LEFT JOIN branches b ON o.branch_uid = b.branch_uid LEFT JOIN arrived a ON o.change_uid = a.change_uid
)
SELECT company_id, day, count(*) AS changes, count(arrived_at) AS arrived, quantile_disc(lag, 0.5) / 1e6 AS median_s,
       quantile_disc(lag, 0.95) / 1e6 AS p95_s, max(lag) / 1e6 AS max_s
FROM lags GROUP BY company_id, day
