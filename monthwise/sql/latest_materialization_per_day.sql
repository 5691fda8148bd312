WITH cal AS (
    SELECT CAST(range AS DATE) AS day FROM range(DATE '2020-12-31', DATE '2023-01-01', INTERVAL 1 DAY)
), ok AS (
    SELECT run_id, asset, started_at, CAST(try_strptime(partition_start, '%Y-%m-%d') AS DATE) AS s,
           CAST(try_strptime(partition_end, '%Y-%m-%d') AS DATE) AS e
    FROM runs WHERE status = 'SUCCESS'
), ranked AS (
    SELECT ok.asset, cal.day, ok.run_id, ok.started_at,
           row_number() OVER (PARTITION BY ok.asset, cal.day ORDER BY ok.started_at DESC, ok.run_id DESC) AS rn
    FROM cal JOIN ok ON cal.day BETWEEN ok.s AND ok.e
)
SELECT asset, day, run_id, started_at FROM ranked WHERE rn = 1
