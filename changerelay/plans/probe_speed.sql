-- Download speed of each probe sample in Mbps, or -1 when the sample failed.
SELECT DISTINCT link_id, seq,
       CASE WHEN ok AND seconds > 0.001 AND bytes > 0 THEN bytes * 8.0 / 1048576.0 / seconds ELSE -1.0 END AS mbps
FROM link_telemetry
WHERE kind = 'probe'
