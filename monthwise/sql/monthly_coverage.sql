WITH months AS (
    SELECT CAST(range AS DATE) AS month FROM range(DATE '2021-01-01', DATE '2022-01-01', INTERVAL 1 MONTH)
), c AS (
    SELECT CAST(date_trunc('month', CAST(event_time AS DATE)) AS DATE) AS month, count(*) AS n
    FROM trx WHERE event_time IS NOT NULL GROUP BY 1
)
SELECT months.month, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count FROM months LEFT JOIN c USING (month)
