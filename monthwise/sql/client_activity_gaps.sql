WITH c AS (SELECT DISTINCT client_id FROM trx), cal AS (
    SELECT CAST(range AS DATE) AS day FROM range(DATE '2020-12-31', DATE '2023-01-01', INTERVAL 1 DAY)
), r AS (
    SELECT DISTINCT client_id, CAST(event_time AS DATE) AS d FROM trx WHERE event_time IS NOT NULL
), quiet AS (
    SELECT c.client_id, cal.day FROM c, cal
    WHERE NOT EXISTS (
        SELECT 1 FROM r WHERE r.client_id IS NOT DISTINCT FROM c.client_id AND r.d > cal.day - INTERVAL 1 MONTH AND r.d <= cal.day)
), runs AS (
    SELECT client_id, min(day) AS a, max(day) AS b, count(*) AS n FROM (
        SELECT *, day - CAST(row_number() OVER (PARTITION BY client_id ORDER BY day) AS INTEGER) AS island FROM quiet)
    GROUP BY client_id, island
), best AS (
    SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY n DESC, a DESC) AS place FROM runs
)
SELECT c.client_id, CAST(coalesce(best.n, 0) AS BIGINT) AS gap_days, best.a AS gap_start, best.b AS gap_end,
       CAST(coalesce(tail.n, 0) AS BIGINT) AS dormant_days
FROM c LEFT JOIN best ON best.client_id IS NOT DISTINCT FROM c.client_id AND place = 1
LEFT JOIN runs tail ON tail.client_id IS NOT DISTINCT FROM c.client_id AND tail.b = DATE '2022-12-31'
