SELECT client_id, event_time, CAST(amount AS DOUBLE) AS amount, event_type, event_subtype, currency,
       src_type11, src_type12, dst_type11, dst_type12, src_type22, src_type32, fold
FROM trx WHERE event_time IS NOT NULL
UNION ALL
SELECT client_id, event_time, amount, event_type, event_subtype, currency,
       src_type11, src_type12, dst_type11, dst_type12, src_type22, src_type32, fold
FROM trx_late WHERE event_time IS NOT NULL
