WITH cal AS (
    SELECT CAST(range AS DATE) AS day FROM range(DATE '2020-12-31', DATE '2023-01-01', INTERVAL 1 DAY)
), names AS (
    SELECT * FROM (VALUES ('trx'), ('geo'), ('dialog')) AS t(dataset)
), c AS (
    SELECT 'trx' AS dataset, CAST(event_time AS DATE) AS day, count(*) AS n FROM trx GROUP BY 2
    UNION ALL
    SELECT 'geo', CAST(event_time AS DATE), count(*) FROM geo GROUP BY 2
    UNION ALL
    SELECT 'dialog', CAST(event_time AS DATE), count(*) FROM dialog GROUP BY 2
)
SELECT names.dataset, cal.day, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
FROM names CROSS JOIN cal LEFT JOIN c ON c.dataset = names.dataset AND c.day = cal.day
