WITH cal AS (
    SELECT CAST(range AS DATE) AS day FROM range(DATE '2020-12-31', DATE '2023-01-01', INTERVAL 1 DAY)
), ok AS (
    SELECT asset, CAST(try_strptime(partition_start, '%Y-%m-%d') AS DATE) AS s,
           CAST(try_strptime(partition_end, '%Y-%m-%d') AS DATE) AS e
    FROM runs WHERE status = 'SUCCESS'
), assets AS (
    SELECT * FROM (VALUES ('trx'), ('fetch_daily_data')) AS t(asset)
)
SELECT assets.asset, cal.day
FROM assets CROSS JOIN cal
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.asset = assets.asset AND cal.day BETWEEN ok.s AND ok.e)
