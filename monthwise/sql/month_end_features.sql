WITH r AS (
    SELECT client_id, CAST(event_time AS DATE) AS d, CAST(amount AS DOUBLE) AS amount,
           CAST(event_type AS VARCHAR) AS event_type
    FROM trx WHERE event_time IS NOT NULL
), ends AS (
    SELECT DISTINCT last_day(CAST(range AS DATE)) AS m
    FROM range(DATE '2020-12-31', DATE '2023-01-01', INTERVAL 1 DAY)
)
SELECT x.client_id, ends.m AS month_end, avg(x.amount) AS avg_amount,
       CAST(coalesce(sum(x.amount), 0) AS DOUBLE) AS sum_amount, CAST(count(x.event_type) AS BIGINT) AS txn_count
FROM ends JOIN r x ON x.d > ends.m - INTERVAL 1 MONTH AND x.d <= ends.m
GROUP BY x.client_id, ends.m
