WITH stage AS (
    SELECT client_id, CAST(event_type AS VARCHAR) AS event_type, CAST(event_time AS DATE) AS d, CAST(amount AS DOUBLE) AS amount
    FROM trx WHERE CAST(event_time AS DATE) BETWEEN DATE '2020-12-31' AND DATE '2022-12-31'
), levelled AS (
    SELECT 'client' AS level, client_id, CAST(NULL AS VARCHAR) AS kind, event_type, d, amount FROM stage
    UNION ALL
    SELECT 'client_type', client_id, event_type, event_type, d, amount FROM stage
), k AS (
    SELECT level, client_id, kind, d, count(*) AS n FROM levelled GROUP BY ALL
), f AS (
    SELECT k.level, k.client_id, k.kind, k.d, k.n, avg(x.amount) AS avg_amount, coalesce(sum(x.amount), 0) AS sum_amount,
           count(x.event_type) AS txn_count
    FROM k JOIN levelled x
      ON x.level = k.level AND x.client_id IS NOT DISTINCT FROM k.client_id AND x.kind IS NOT DISTINCT FROM k.kind
     AND x.d > k.d - INTERVAL 1 MONTH AND x.d <= k.d
    GROUP BY ALL
)
SELECT level, client_id, kind AS event_type, d AS event_time, avg_amount, CAST(sum_amount AS DOUBLE) AS sum_amount,
       CAST(txn_count AS BIGINT) AS txn_count
FROM f, range(n)
