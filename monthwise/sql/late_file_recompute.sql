WITH stage AS (
    SELECT client_id, CAST(event_time AS DATE) AS d, CAST(amount AS DOUBLE) AS amount,
           CAST(event_type AS VARCHAR) AS event_type
    FROM trx WHERE CAST(event_time AS DATE) BETWEEN DATE '2020-12-31' AND DATE '2022-12-31'
    UNION ALL
    SELECT client_id, CAST(event_time AS DATE), amount, CAST(event_type AS VARCHAR)
    FROM trx_late WHERE CAST(event_time AS DATE) BETWEEN DATE '2020-12-31' AND DATE '2022-12-31'
), cal AS (
    SELECT CAST(range AS DATE) AS day FROM range(DATE '2020-12-31', DATE '2023-01-01', INTERVAL 1 DAY)
), affected AS (
    SELECT DISTINCT cal.day
    FROM cal JOIN trx_late l
      ON CAST(l.event_time AS DATE) > cal.day - INTERVAL 1 MONTH AND CAST(l.event_time AS DATE) <= cal.day
), k AS (
    SELECT DISTINCT client_id, d FROM stage WHERE d IN (SELECT day FROM affected)
), f AS (
    SELECT k.client_id, k.d, avg(x.amount) AS avg_amount, coalesce(sum(x.amount), 0) AS sum_amount,
           count(x.event_type) AS txn_count
    FROM k JOIN stage x
      ON x.client_id IS NOT DISTINCT FROM k.client_id AND x.d > k.d - INTERVAL 1 MONTH AND x.d <= k.d
    GROUP BY k.client_id, k.d
)
SELECT s.client_id, s.d AS event_time, f.avg_amount, CAST(f.sum_amount AS DOUBLE) AS sum_amount,
       CAST(f.txn_count AS BIGINT) AS txn_count
FROM stage s JOIN f ON s.client_id IS NOT DISTINCT FROM f.client_id AND s.d = f.d
