SELECT CAST(event_time AS DATE) AS day, CAST(count(DISTINCT client_id) AS BIGINT) AS active_clients
FROM trx WHERE event_time IS NOT NULL
GROUP BY 1
