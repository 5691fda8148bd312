SELECT day, CAST(count(*) AS BIGINT) AS row_count FROM (
    SELECT CAST(event_time AS DATE) AS day FROM trx WHERE event_time IS NOT NULL
    UNION ALL
    SELECT CAST(event_time AS DATE) FROM trx_late WHERE event_time IS NOT NULL
) GROUP BY day
