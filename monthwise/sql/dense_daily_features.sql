WITH r AS (
    SELECT client_id, CAST(event_time AS DATE) AS d, CAST(amount AS DOUBLE) AS amount,
           CAST(event_type AS VARCHAR) AS event_type
    FROM trx WHERE event_time IS NOT NULL
), cal AS (
    SELECT CAST(range AS DATE) AS d FROM range(DATE '2020-12-31', DATE '2023-01-01', INTERVAL 1 DAY)
)
SELECT x.client_id, cal.d AS event_time, avg(x.amount) AS avg_amount,
       CAST(coalesce(sum(x.amount), 0) AS DOUBLE) AS sum_amount, CAST(count(x.event_type) AS BIGINT) AS txn_count
FROM cal JOIN r x ON x.d > cal.d - INTERVAL 1 MONTH AND x.d <= cal.d
GROUP BY x.client_id, cal.d
