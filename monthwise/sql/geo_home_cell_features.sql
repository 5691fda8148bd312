WITH cal AS (
    SELECT CAST(range AS DATE) AS day FROM range(DATE '2020-12-31', DATE '2023-01-01', INTERVAL 1 DAY)
), cells AS (
    SELECT g.client_id, cal.day, g.geohash_5 AS cell, count(*) AS n
    FROM cal JOIN geo g ON CAST(g.event_time AS DATE) > cal.day - INTERVAL 1 MONTH AND CAST(g.event_time AS DATE) <= cal.day
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY client_id, day ORDER BY cell IS NULL, n DESC, cell) AS place,
           sum(n) OVER (PARTITION BY client_id, day) AS total
    FROM cells
)
SELECT client_id, day AS event_time, cell AS home_cell, CASE WHEN cell IS NOT NULL THEN n / total END AS home_share,
       CAST(total AS BIGINT) AS geo_events
FROM ranked WHERE place = 1
