WITH cal AS (
    SELECT CAST(range AS DATE) AS day FROM range(DATE '2020-12-31', DATE '2023-01-01', INTERVAL 1 DAY)
), r AS (
    SELECT client_id, CAST(event_time AS DATE) AS d, CAST(amount AS DOUBLE) AS amount, event_type, 0 AS late FROM trx
    UNION ALL SELECT client_id, CAST(event_time AS DATE), amount, event_type, 1 FROM trx_late
), x AS (
    SELECT cal.day, r.* FROM cal JOIN r
      ON r.d > cal.day - INTERVAL 1 MONTH AND r.d <= cal.day AND r.d BETWEEN DATE '2020-12-31' AND DATE '2022-12-31'
)
SELECT client_id, day AS event_time, avg(amount) FILTER (WHERE late = 0) AS avg_amount_before, avg(amount) AS avg_amount_after,
       coalesce(sum(amount) FILTER (WHERE late = 0), 0) AS sum_amount_before, coalesce(sum(amount), 0) AS sum_amount_after,
       count(event_type) FILTER (WHERE late = 0) AS txn_count_before, count(event_type) AS txn_count_after
FROM x GROUP BY client_id, day HAVING max(late) = 1
