-- Per company, the ready and in-flight backlog, its age and the ticks of 200 needed to drain it.
SELECT b.company_id,
       CAST(count(*) FILTER (WHERE s.status = 1) AS BIGINT) AS ready,
       CAST(count(*) FILTER (WHERE s.status = 9) AS BIGINT) AS in_flight,
       min(o.create_date) FILTER (WHERE s.status = 1) AS oldest_ready,
       max(o.create_date) FILTER (WHERE s.status = 1) AS newest_ready,
       CASE WHEN b.company_id IS NULL THEN NULL
            ELSE CAST(ceil(count(*) FILTER (WHERE s.status = 1) / 200.0) AS BIGINT) END AS ticks
FROM outbox o
JOIN replication_status s ON o.status_uid = s.status_uid
LEFT JOIN branches b ON o.branch_uid = b.branch_uid
WHERE s.status IN (1, 9)
GROUP BY b.company_id
