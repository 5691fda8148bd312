WITH r AS (
    SELECT client_id, CAST(event_time AS DATE) AS d, CAST(amount AS DOUBLE) AS amount,
           CAST(event_type AS VARCHAR) AS event_type
    FROM trx WHERE CAST(event_time AS DATE) BETWEEN DATE '2020-12-31' AND DATE '2022-12-31'
), k AS (
    SELECT DISTINCT client_id, event_type, d FROM r
), f AS (
    SELECT k.client_id, k.event_type, k.d, avg(x.amount) AS avg_amount,
           coalesce(sum(x.amount), 0) AS sum_amount, count(x.event_type) AS txn_count
    FROM k JOIN r x
      ON x.client_id IS NOT DISTINCT FROM k.client_id AND x.event_type IS NOT DISTINCT FROM k.event_type
     AND x.d > k.d - INTERVAL 1 MONTH AND x.d <= k.d
    GROUP BY k.client_id, k.event_type, k.d
)
SELECT r.client_id, r.event_type, r.d AS event_time, f.avg_amount, CAST(f.sum_amount AS DOUBLE) AS sum_amount,
       CAST(f.txn_count AS BIGINT) AS txn_count
FROM r JOIN f
  ON r.client_id IS NOT DISTINCT FROM f.client_id AND r.event_type IS NOT DISTINCT FROM f.event_type AND r.d = f.d
