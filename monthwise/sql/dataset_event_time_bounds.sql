SELECT 'trx' AS dataset, min(event_time) AS min_date, max(event_time) AS max_date FROM trx
UNION ALL
SELECT 'geo', min(event_time), max(event_time) FROM geo
UNION ALL
SELECT 'dialog', min(event_time), max(event_time) FROM dialog
