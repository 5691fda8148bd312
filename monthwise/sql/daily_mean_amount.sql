SELECT client_id, CAST(event_time AS DATE) AS event_time, avg(CAST(amount AS DOUBLE)) AS mean_amount
FROM trx WHERE event_time IS NOT NULL
GROUP BY client_id, CAST(event_time AS DATE)
