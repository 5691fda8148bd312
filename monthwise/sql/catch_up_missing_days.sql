WITH r AS (
    SELECT client_id, CAST(event_time AS DATE) AS d, CAST(amount AS DOUBLE) AS amount,
           CAST(event_type AS VARCHAR) AS event_type
    FROM trx WHERE CAST(event_time AS DATE) BETWEEN DATE '2020-12-31' AND DATE '2022-12-31'
), ok AS (
    SELECT CAST(try_strptime(partition_start, '%Y-%m-%d') AS DATE) AS s,
           CAST(try_strptime(partition_end, '%Y-%m-%d') AS DATE) AS e
    FROM runs WHERE asset = 'fetch_daily_data' AND status = 'SUCCESS'
), missing AS (
    SELECT DISTINCT d FROM r
    WHERE d < DATE '2023-01-01' AND NOT EXISTS (SELECT 1 FROM ok WHERE r.d BETWEEN ok.s AND ok.e)
), k AS (
    SELECT DISTINCT client_id, d FROM r WHERE d IN (SELECT d FROM missing)
), f AS (
    SELECT k.client_id, k.d, avg(x.amount) AS avg_amount, coalesce(sum(x.amount), 0) AS sum_amount,
           count(x.event_type) AS txn_count
    FROM k JOIN r x
      ON x.client_id IS NOT DISTINCT FROM k.client_id AND x.d > k.d - INTERVAL 1 MONTH AND x.d <= k.d
    GROUP BY k.client_id, k.d
)
SELECT r.client_id, r.d AS event_time, f.avg_amount, CAST(f.sum_amount AS DOUBLE) AS sum_amount,
       CAST(f.txn_count AS BIGINT) AS txn_count
FROM r JOIN f ON r.client_id IS NOT DISTINCT FROM f.client_id AND r.d = f.d
