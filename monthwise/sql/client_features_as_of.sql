SELECT client_id, DATE '2022-12-31' AS as_of, avg(CAST(amount AS DOUBLE)) AS avg_amount,
       CAST(coalesce(sum(CAST(amount AS DOUBLE)), 0) AS DOUBLE) AS sum_amount,
       CAST(count(event_type) AS BIGINT) AS txn_count
FROM trx
WHERE CAST(event_time AS DATE) > DATE '2022-12-31' - INTERVAL 1 MONTH
  AND CAST(event_time AS DATE) <= DATE '2022-12-31'
GROUP BY client_id
