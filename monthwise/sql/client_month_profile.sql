WITH ends AS (
    SELECT DISTINCT last_day(CAST(range AS DATE)) AS m FROM range(DATE '2020-12-31', DATE '2023-01-01', INTERVAL 1 DAY)
), t AS (
    SELECT client_id, m, avg(CAST(amount AS DOUBLE)) AS avg_amount, sum(CAST(amount AS DOUBLE)) AS sum_amount, count(event_type) AS txn_count
    FROM ends JOIN trx ON CAST(event_time AS DATE) > m - INTERVAL 1 MONTH AND CAST(event_time AS DATE) <= m GROUP BY ALL
), g AS (
    SELECT client_id, m, count(*) AS geo_events, count(DISTINCT geohash_5) AS geo_cells
    FROM ends JOIN geo ON CAST(event_time AS DATE) > m - INTERVAL 1 MONTH AND CAST(event_time AS DATE) <= m GROUP BY ALL
), d AS (
    SELECT client_id, m, embedding
    FROM ends JOIN dialog ON CAST(event_time AS DATE) > m - INTERVAL 1 MONTH AND CAST(event_time AS DATE) <= m
), n AS (
    SELECT client_id, m, count(*) AS dialogs FROM d GROUP BY ALL
), p AS (
    SELECT client_id, m, place, avg(v) AS v FROM (
        SELECT client_id, m, generate_subscripts(embedding, 1) AS place, CAST(unnest(embedding) AS DOUBLE) AS v FROM d)
    GROUP BY ALL
), e AS (
    SELECT client_id, m, list(v ORDER BY place) AS dialog_embedding FROM p GROUP BY ALL HAVING count(v) > 0
), k AS (
    SELECT client_id, m FROM t UNION SELECT client_id, m FROM g UNION SELECT client_id, m FROM n
)
SELECT k.client_id, k.m AS month_end, avg_amount, coalesce(sum_amount, 0) AS sum_amount, coalesce(txn_count, 0) AS txn_count,
       coalesce(geo_events, 0) AS geo_events, coalesce(geo_cells, 0) AS geo_cells, coalesce(dialogs, 0) AS dialogs, dialog_embedding
FROM k LEFT JOIN t ON t.client_id IS NOT DISTINCT FROM k.client_id AND t.m = k.m
LEFT JOIN g ON g.client_id IS NOT DISTINCT FROM k.client_id AND g.m = k.m
LEFT JOIN n ON n.client_id IS NOT DISTINCT FROM k.client_id AND n.m = k.m
LEFT JOIN e ON e.client_id IS NOT DISTINCT FROM k.client_id AND e.m = k.m
