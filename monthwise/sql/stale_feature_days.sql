WITH cal AS (
    SELECT CAST(range AS DATE) AS day FROM range(DATE '2020-12-31', DATE '2023-01-01', INTERVAL 1 DAY)
), ok AS (
    SELECT run_id, asset, started_at, CAST(try_strptime(partition_start, '%Y-%m-%d') AS DATE) AS s,
           CAST(try_strptime(partition_end, '%Y-%m-%d') AS DATE) AS e
    FROM runs WHERE status = 'SUCCESS'
), feat AS (
    SELECT day, run_id, started_at FROM (
        SELECT cal.day, ok.run_id, ok.started_at,
               row_number() OVER (PARTITION BY cal.day ORDER BY ok.started_at DESC, ok.run_id DESC) AS rn
        FROM cal JOIN ok ON ok.asset = 'fetch_daily_data' AND cal.day BETWEEN ok.s AND ok.e
    ) WHERE rn = 1
), staged AS (
    SELECT cal.day, max(ok.started_at) AS last_staged
    FROM cal JOIN ok ON ok.asset = 'trx' AND ok.s <= cal.day AND ok.e > cal.day - INTERVAL 1 MONTH
    GROUP BY cal.day
)
SELECT feat.day, feat.run_id AS feature_run_id
FROM feat JOIN staged USING (day)
WHERE staged.last_staged > feat.started_at
