-- Per company, the newest in-progress run of a synchronization interface.
WITH open_run AS (
  SELECT company_id, run_uid, create_date FROM (
    SELECT i.company_id, r.run_uid, r.create_date,
           row_number() OVER (PARTITION BY i.company_id ORDER BY r.create_date DESC, r.run_uid DESC) AS rn
    FROM tracking_runs r
    JOIN tracking_status ts ON r.run_status_uid = ts.run_status_uid
    JOIN interfaces i ON r.interface_uid = i.interface_uid
    JOIN interface_types it ON i.interface_type_uid = it.interface_type_uid
    WHERE ts.run_status = 1 AND it.type_code = 4)
  WHERE rn = 1
)
SELECT * FROM open_run
