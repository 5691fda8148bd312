WITH r AS (
    SELECT client_id, CAST(event_time AS DATE) AS d, CAST(amount AS DOUBLE) AS amount,
           CAST(event_type AS VARCHAR) AS event_type
    FROM trx WHERE CAST(event_time AS DATE) BETWEEN DATE '2022-12-01' AND DATE '2022-12-31'
), f AS (
    SELECT client_id, avg(amount) AS avg_amount, coalesce(sum(amount), 0) AS sum_amount,
           count(event_type) AS txn_count
    FROM r WHERE d > DATE '2022-12-31' - INTERVAL 1 MONTH
    GROUP BY client_id
)
SELECT r.client_id, r.d AS event_time, f.avg_amount, CAST(f.sum_amount AS DOUBLE) AS sum_amount,
       CAST(f.txn_count AS BIGINT) AS txn_count
FROM r JOIN f ON r.client_id IS NOT DISTINCT FROM f.client_id
WHERE r.d = DATE '2022-12-31'
