-- Batch size per link after each transfer, and the action taken.
WITH RECURSIVE cfg AS (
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
),
samples AS (
  SELECT DISTINCT t.link_id, t.seq, t.kind, t.bytes, t.seconds, t.ok, t.duration_s, t.attempted, t.succeeded
  FROM link_telemetry t JOIN cfg c ON t.link_id = c.link_id
  WHERE t.kind IN ('probe', 'transfer')
),
ordered AS (
  SELECT s.*, row_number() OVER (PARTITION BY s.link_id ORDER BY s.seq) AS rn FROM samples s
),
fold AS (
  SELECT c.link_id, CAST(0 AS BIGINT) AS rn, CAST(NULL AS BIGINT) AS seq, CAST(NULL AS VARCHAR) AS kind,
         CAST(-1.0 AS DOUBLE) AS ema_speed, CAST(-1.0 AS DOUBLE) AS ema_duration, c.initial_count AS count,
         CAST(NULL AS VARCHAR) AS action
  FROM cfg c
  UNION ALL
  SELECT link_id, rn, seq, kind, ema_speed, ema_duration,
         CAST(CASE action
           WHEN 'down_failures' THEN greatest(min_count, prev_count - greatest(1, ceil(prev_count * (1 - decrease)
                * greatest(CAST(1.0 AS DOUBLE), 1 + (1 - rate / threshold) * CAST(1.5 AS DOUBLE)))))
           WHEN 'down_slow' THEN greatest(min_count, prev_count - greatest(1, ceil(prev_count * (1 - decrease)
                * greatest(CAST(1.0 AS DOUBLE), ratio / over_ratio))))
           WHEN 'up' THEN least(max_count, prev_count + greatest(1, ceil(step
                * greatest(CAST(1.0 AS DOUBLE), under_ratio / ratio * CAST(1.2 AS DOUBLE)))))
           ELSE prev_count END AS INTEGER) AS count,
         action
  FROM (
    SELECT *,
           CASE WHEN kind <> 'transfer' THEN NULL
                WHEN att <= 0 THEN 'skip'
                WHEN ema_duration <= 0 THEN 'no_estimate'
                WHEN rate < threshold THEN 'down_failures'
                WHEN ratio > over_ratio THEN 'down_slow'
                WHEN ratio < under_ratio THEN 'up'
                ELSE 'hold' END AS action
    FROM (
      SELECT *, ema_duration * prev_count / target_s AS ratio
      FROM (
        SELECT o.link_id, o.rn, o.seq, o.kind, f.count AS prev_count, o.att, o.rate,
               c.target_s, c.min_count, c.max_count, c.decrease, c.step, c.threshold, c.over_ratio, c.under_ratio,
               CASE WHEN o.kind <> 'probe' THEN f.ema_speed
                    WHEN o.mbps < 0 THEN CAST(0.0 AS DOUBLE)
                    WHEN f.ema_speed < 0 THEN o.mbps
                    ELSE o.mbps * c.speed_alpha + f.ema_speed * (1 - c.speed_alpha) END AS ema_speed,
               CASE WHEN o.kind <> 'transfer' OR o.att <= 0 OR o.x IS NULL THEN f.ema_duration
                    WHEN f.ema_duration < 0 THEN o.x
                    ELSE o.x * c.duration_alpha + f.ema_duration * (1 - c.duration_alpha) END AS ema_duration
        FROM fold f
        JOIN (
          SELECT link_id, rn, seq, kind,
                 CASE WHEN ok AND seconds > 0.001 AND bytes > 0
                      THEN bytes * CAST(8 AS DOUBLE) / CAST(1048576 AS DOUBLE) / seconds
                      ELSE CAST(-1.0 AS DOUBLE) END AS mbps,
                 coalesce(attempted, 0) AS att,
                 CASE WHEN coalesce(attempted, 0) > 0 THEN coalesce(succeeded, 0) / CAST(attempted AS DOUBLE) END AS rate,
                 CASE WHEN coalesce(attempted, 0) > 0 AND coalesce(succeeded, 0) > 0 AND coalesce(duration_s, 0) > 0
                      THEN duration_s / succeeded END AS x
          FROM ordered) o ON o.link_id = f.link_id AND o.rn = f.rn + 1
        JOIN cfg c ON c.link_id = o.link_id)))
),
done AS (SELECT 1)
SELECT link_id, seq, ema_duration, count, action FROM fold WHERE kind = 'transfer'
