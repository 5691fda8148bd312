SELECT client_id, CAST(date_trunc('month', CAST(event_time AS DATE)) AS DATE) AS month,
       avg(CAST(amount AS DOUBLE)) AS avg_amount,
       CAST(coalesce(sum(CAST(amount AS DOUBLE)), 0) AS DOUBLE) AS sum_amount,
       CAST(count(event_type) AS BIGINT) AS txn_count
FROM trx WHERE event_time IS NOT NULL
GROUP BY client_id, CAST(date_trunc('month', CAST(event_time AS DATE)) AS DATE)
