-- Daily run counts per company, interface type and run status.
SELECT i.company_id, t.type_code, CAST(r.create_date AS DATE) AS day, ts.run_status,
       CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE r.error_message IS NOT NULL AND regexp_matches(r.error_message, '\S')) AS BIGINT) AS with_error
FROM tracking_runs r
LEFT JOIN interfaces i ON r.interface_uid = i.interface_uid
LEFT JOIN interface_types t ON i.interface_type_uid = t.interface_type_uid
LEFT JOIN tracking_status ts ON r.run_status_uid = ts.run_status_uid
GROUP BY i.company_id, t.type_code, CAST(r.create_date AS DATE), ts.run_status
