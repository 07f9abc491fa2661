-- The status lookup, plus code 9 ('mark_sent') when no row carries that code.
SELECT status_uid, status, name FROM replication_status
UNION ALL
SELECT '0834a04e-53cc-6781-3a2c-56968694e482', 9, 'mark_sent'
WHERE NOT EXISTS (SELECT 1 FROM replication_status WHERE status = 9)
