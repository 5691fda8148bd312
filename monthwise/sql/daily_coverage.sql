WITH cal AS (
    SELECT CAST(range AS DATE) AS day FROM range(DATE '2020-12-31', DATE '2023-01-01', INTERVAL 1 DAY)
), c AS (
    SELECT CAST(event_time AS DATE) AS day, count(*) AS n FROM trx WHERE event_time IS NOT NULL GROUP BY 1
)
SELECT cal.day, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count FROM cal LEFT JOIN c USING (day)
