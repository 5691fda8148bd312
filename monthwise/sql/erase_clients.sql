SELECT dataset, client_id, event_time, fold FROM (
    SELECT 'trx' AS dataset, client_id, event_time, fold FROM trx
    UNION ALL SELECT 'trx', client_id, event_time, fold FROM trx_late
    UNION ALL SELECT 'geo', client_id, event_time, fold FROM geo
    UNION ALL SELECT 'dialog', client_id, event_time, fold FROM dialog
)
WHERE CAST(event_time AS DATE) BETWEEN DATE '2020-12-31' AND DATE '2022-12-31'
  AND (client_id IS NULL OR client_id NOT IN (SELECT client_id FROM erasures WHERE client_id IS NOT NULL))
