-- Per company, its lowest synchronization interface uid and how many it owns.
SELECT i.company_id, min(i.interface_uid) AS interface_uid, CAST(count(*) AS BIGINT) AS interfaces
FROM interfaces i JOIN interface_types t ON i.interface_type_uid = t.interface_type_uid
WHERE t.type_code = 4
GROUP BY i.company_id
