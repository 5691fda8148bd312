WITH old AS (
    SELECT client_id, event_time, CAST(amount AS DOUBLE) AS amount, event_type, event_subtype, currency, src_type11, src_type12,
           dst_type11, dst_type12, src_type22, fold, CAST(event_time AS DATE) AS d
    FROM trx WHERE CAST(event_time AS DATE) BETWEEN DATE '2020-12-31' AND DATE '2022-12-31'
), new AS (
    SELECT client_id, event_time, amount, event_type, event_subtype, currency, src_type11, src_type12,
           dst_type11, dst_type12, src_type22, fold, CAST(event_time AS DATE) AS d
    FROM trx_reexport WHERE CAST(event_time AS DATE) BETWEEN DATE '2022-10-01' AND DATE '2022-12-31'
), held AS (
    SELECT * FROM old WHERE d >= DATE '2022-10-01'
), changed AS (
    SELECT DISTINCT d FROM ((SELECT * FROM held EXCEPT ALL SELECT * FROM new) UNION ALL (SELECT * FROM new EXCEPT ALL SELECT * FROM held))
), stage AS (
    SELECT * FROM old WHERE d NOT IN (SELECT d FROM changed) UNION ALL SELECT * FROM new WHERE d IN (SELECT d FROM changed)
), k AS (
    SELECT client_id, d, count(*) AS n FROM stage
    WHERE EXISTS (SELECT 1 FROM changed c WHERE c.d > stage.d - INTERVAL 1 MONTH AND c.d <= stage.d) GROUP BY client_id, d
), f AS (
    SELECT k.client_id, k.d, k.n, avg(x.amount) AS avg_amount, coalesce(sum(x.amount), 0) AS sum_amount, count(x.event_type) AS txn_count
    FROM k JOIN stage x ON x.client_id IS NOT DISTINCT FROM k.client_id AND x.d > k.d - INTERVAL 1 MONTH AND x.d <= k.d
    GROUP BY ALL
)
SELECT client_id, d AS event_time, avg_amount, CAST(sum_amount AS DOUBLE) AS sum_amount, CAST(txn_count AS BIGINT) AS txn_count
FROM f, range(n)
