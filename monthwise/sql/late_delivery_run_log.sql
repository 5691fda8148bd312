WITH late AS (
    SELECT CAST(event_time AS DATE) AS d FROM trx_late WHERE event_time IS NOT NULL
), cal AS (
    SELECT CAST(range AS DATE) AS day FROM range(DATE '2020-12-31', DATE '2023-01-01', INTERVAL 1 DAY)
), staged AS (
    SELECT 'trx' AS asset, day, count(*) AS n FROM cal JOIN late ON d = day GROUP BY day
), both_tables AS (
    SELECT d FROM late UNION ALL SELECT CAST(event_time AS DATE) FROM trx
), features AS (
    SELECT 'fetch_daily_data' AS asset, day, (SELECT count(*) FROM both_tables b WHERE b.d = day) AS n
    FROM cal WHERE EXISTS (SELECT 1 FROM late WHERE d > day - INTERVAL 1 MONTH AND d <= day)
), days AS (
    SELECT * FROM staged UNION ALL SELECT * FROM features
), runs AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY asset ORDER BY day) AS INTEGER) AS island FROM days
)
SELECT asset, strftime(min(day), '%Y-%m-%d') AS partition_start, strftime(max(day), '%Y-%m-%d') AS partition_end,
       'SUCCESS' AS status, CAST(sum(n) AS BIGINT) AS row_count
FROM runs GROUP BY asset, island
