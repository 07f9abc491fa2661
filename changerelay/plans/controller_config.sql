-- Effective controller settings per link: defaults, clamped values and the starting size.
WITH filled AS (
  SELECT link_id, company_id,
         CASE WHEN target_s IS NULL OR target_s <= 0 THEN 5.0 ELSE target_s END AS target_s,
         greatest(coalesce(min_count, 1), 1) AS min_count,
         max_count AS raw_max, initial_count AS raw_initial,
         least(greatest(coalesce(decrease, 0.9), 0.1), 0.99) AS decrease,
         greatest(coalesce(step, 1.0), 1.0) AS step,
         least(greatest(coalesce(threshold, 0.98), 0.5), 1.0) AS threshold,
         greatest(coalesce(over_ratio, 1.2), 1.0) AS over_ratio,
         least(greatest(coalesce(under_ratio, 0.7), 0.1), 1.0) AS under_ratio,
         least(greatest(coalesce(speed_alpha, 0.2), 0.01), 1.0) AS speed_alpha,
         least(greatest(coalesce(duration_alpha, 0.3), 0.01), 1.0) AS duration_alpha
  FROM link_settings
),
sized AS (
  SELECT *, greatest(coalesce(raw_max, 100), min_count + 1) AS max_count FROM filled
)
SELECT link_id, company_id, CAST(target_s AS DOUBLE) AS target_s, CAST(min_count AS INTEGER) AS min_count,
       CAST(max_count AS INTEGER) AS max_count,
       CAST(least(greatest(coalesce(raw_initial, max_count // 2), min_count), max_count) AS INTEGER) AS initial_count,
       CAST(decrease AS DOUBLE) AS decrease, CAST(step AS DOUBLE) AS step, CAST(threshold AS DOUBLE) AS threshold,
       CAST(over_ratio AS DOUBLE) AS over_ratio, CAST(under_ratio AS DOUBLE) AS under_ratio,
       CAST(speed_alpha AS DOUBLE) AS speed_alpha, CAST(duration_alpha AS DOUBLE) AS duration_alpha
FROM sized
