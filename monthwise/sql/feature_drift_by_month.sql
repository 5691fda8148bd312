WITH r AS (
    SELECT client_id, CAST(event_time AS DATE) AS d, CAST(amount AS DOUBLE) AS amount, event_type
    FROM trx WHERE event_time IS NOT NULL
), ends AS (
    SELECT DISTINCT last_day(CAST(range AS DATE)) AS m
    FROM range(DATE '2020-12-31', DATE '2023-01-01', INTERVAL 1 DAY)
), f AS (
    SELECT x.client_id, CAST(date_trunc('month', ends.m) AS DATE) AS month, avg(x.amount) AS avg_amount,
           CAST(coalesce(sum(x.amount), 0) AS DOUBLE) AS sum_amount, CAST(count(x.event_type) AS DOUBLE) AS txn_count
    FROM ends JOIN r x ON x.d > ends.m - INTERVAL 1 MONTH AND x.d <= ends.m
    GROUP BY x.client_id, ends.m
), v AS (
    SELECT month, 'avg_amount' AS feature, avg_amount AS v FROM f
    UNION ALL SELECT month, 'sum_amount', sum_amount FROM f
    UNION ALL SELECT month, 'txn_count', txn_count FROM f
), k AS (
    SELECT month, feature, v, count(v) OVER (PARTITION BY month, feature) AS n,
           row_number() OVER (PARTITION BY month, feature ORDER BY v NULLS LAST) AS place
    FROM v
)
SELECT month, feature, CAST(max(n) AS BIGINT) AS n_clients,
       min(v) FILTER (WHERE 100 * place >= 5 * n) AS p05, min(v) FILTER (WHERE 100 * place >= 25 * n) AS p25,
       min(v) FILTER (WHERE 100 * place >= 50 * n) AS p50, min(v) FILTER (WHERE 100 * place >= 75 * n) AS p75,
       min(v) FILTER (WHERE 100 * place >= 95 * n) AS p95
FROM k GROUP BY month, feature
