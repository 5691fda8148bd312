WITH stage AS (
    SELECT client_id, CAST(event_type AS VARCHAR) AS event_type, CAST(event_time AS DATE) AS d, CAST(amount AS DOUBLE) AS amount
    FROM trx WHERE CAST(event_time AS DATE) BETWEEN DATE '2020-12-31' AND DATE '2022-12-31'
    UNION ALL
    SELECT client_id, CAST(event_type AS VARCHAR), CAST(event_time AS DATE), amount
    FROM trx_late WHERE CAST(event_time AS DATE) BETWEEN DATE '2020-12-31' AND DATE '2022-12-31'
), k AS (
    SELECT client_id, event_type, d, count(*) AS n FROM stage GROUP BY ALL
), f AS (
    SELECT k.client_id, k.event_type, k.d, k.n, avg(x.amount) AS avg_amount, coalesce(sum(x.amount), 0) AS sum_amount,
           count(x.event_type) AS txn_count
    FROM k JOIN stage x
      ON x.client_id IS NOT DISTINCT FROM k.client_id AND x.event_type IS NOT DISTINCT FROM k.event_type
     AND x.d > k.d - INTERVAL 1 MONTH AND x.d <= k.d
    GROUP BY ALL
)
SELECT client_id, event_type, d AS event_time, avg_amount, CAST(sum_amount AS DOUBLE) AS sum_amount,
       CAST(txn_count AS BIGINT) AS txn_count
FROM f, range(n)
