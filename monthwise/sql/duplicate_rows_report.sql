WITH g AS (
    SELECT client_id, event_time, amount, event_type, event_subtype, currency, src_type11, src_type12,
           dst_type11, dst_type12, src_type22, src_type32, fold, count(*) AS copies
    FROM trx
    GROUP BY ALL
)
SELECT CAST(event_time AS DATE) AS day, CAST(sum(copies) AS BIGINT) AS rows, CAST(sum(copies - 1) AS BIGINT) AS repeats
FROM g GROUP BY 1 HAVING sum(copies - 1) > 0
