WITH cal AS (
    SELECT CAST(range AS DATE) AS day FROM range(DATE '2020-12-31', DATE '2023-01-01', INTERVAL 1 DAY)
), l AS (
    SELECT CAST(event_time AS DATE) AS d FROM trx_late WHERE event_time IS NOT NULL
)
SELECT cal.day, CAST(count(*) AS BIGINT) AS late_rows
FROM cal JOIN l ON l.d > cal.day - INTERVAL 1 MONTH AND l.d <= cal.day
GROUP BY cal.day
