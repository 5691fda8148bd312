WITH staged AS (
    SELECT * REPLACE (CAST(amount AS DOUBLE) AS amount)
    FROM trx WHERE CAST(event_time AS DATE) BETWEEN DATE '2020-12-31' AND DATE '2022-12-31'
), late AS (
    SELECT * EXCLUDE (delivered_at), row_number() OVER () AS place
    FROM trx_late WHERE CAST(event_time AS DATE) BETWEEN DATE '2020-12-31' AND DATE '2022-12-31'
), again AS (
    SELECT DISTINCT l.place FROM late l JOIN staged s
      ON l.client_id IS NOT DISTINCT FROM s.client_id AND l.event_time = s.event_time AND l.amount IS NOT DISTINCT FROM s.amount
     AND (l.event_type, l.event_subtype, l.currency, l.src_type11, l.src_type12, l.dst_type11, l.dst_type12, l.src_type22, l.src_type32, l.fold)
         IS NOT DISTINCT FROM
         (s.event_type, s.event_subtype, s.currency, s.src_type11, s.src_type12, s.dst_type11, s.dst_type12, s.src_type22, s.src_type32, s.fold)
)
SELECT * FROM staged UNION ALL SELECT * EXCLUDE (place) FROM late WHERE place NOT IN (SELECT place FROM again)
