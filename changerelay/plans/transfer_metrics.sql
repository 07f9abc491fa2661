-- Success rate and seconds per successful object of each transfer with attempts.
SELECT DISTINCT link_id, seq,
       coalesce(succeeded, 0) / CAST(attempted AS DOUBLE) AS success_rate,
       CASE WHEN coalesce(succeeded, 0) > 0 AND duration_s > 0 THEN duration_s / succeeded END AS sec_per_object
FROM link_telemetry
WHERE kind = 'transfer' AND attempted > 0
