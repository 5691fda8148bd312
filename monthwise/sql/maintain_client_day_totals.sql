WITH staged AS (
    SELECT client_id, CAST(event_time AS DATE) AS day, CAST(amount AS DOUBLE) AS amount, event_type FROM trx
    WHERE CAST(event_time AS DATE) BETWEEN DATE '2020-12-31' AND DATE '2022-09-30'
    UNION ALL
    SELECT client_id, CAST(event_time AS DATE), amount, event_type FROM trx_reexport
    WHERE CAST(event_time AS DATE) BETWEEN DATE '2022-10-01' AND DATE '2022-12-31'
    UNION ALL
    SELECT client_id, CAST(event_time AS DATE), amount, event_type FROM trx_late
    WHERE CAST(event_time AS DATE) BETWEEN DATE '2020-12-31' AND DATE '2022-12-31'
)
SELECT client_id, day, count(*) AS n_rows, count(amount) AS n_amounts, coalesce(sum(amount), 0) AS sum_amount, count(event_type) AS txn_count
FROM staged GROUP BY client_id, day
