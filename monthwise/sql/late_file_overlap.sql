WITH l AS (
    SELECT row_number() OVER () AS rid, * FROM trx_late
), t AS (
    SELECT DISTINCT client_id, event_time, CAST(amount AS DOUBLE) AS amount, event_type, event_subtype, currency,
           src_type11, src_type12, dst_type11, dst_type12, src_type22, src_type32, fold
    FROM trx
), hits AS (
    SELECT DISTINCT l.rid
    FROM l JOIN t
      ON l.client_id IS NOT DISTINCT FROM t.client_id AND l.event_time IS NOT DISTINCT FROM t.event_time
     AND l.amount IS NOT DISTINCT FROM t.amount AND l.event_type IS NOT DISTINCT FROM t.event_type
     AND l.event_subtype IS NOT DISTINCT FROM t.event_subtype AND l.currency IS NOT DISTINCT FROM t.currency
     AND l.src_type11 IS NOT DISTINCT FROM t.src_type11 AND l.src_type12 IS NOT DISTINCT FROM t.src_type12
     AND l.dst_type11 IS NOT DISTINCT FROM t.dst_type11 AND l.dst_type12 IS NOT DISTINCT FROM t.dst_type12
     AND l.src_type22 IS NOT DISTINCT FROM t.src_type22 AND l.src_type32 IS NOT DISTINCT FROM t.src_type32
     AND l.fold IS NOT DISTINCT FROM t.fold
)
SELECT CAST(l.delivered_at AS DATE) AS delivered_day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(hits.rid) AS BIGINT) AS redelivered
FROM l LEFT JOIN hits ON hits.rid = l.rid
GROUP BY 1
