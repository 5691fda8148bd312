SELECT client_id, event_time, CAST(amount AS DOUBLE) AS amount, event_type, event_subtype, currency, src_type11, src_type12,
       dst_type11, dst_type12, src_type22, src_type32, fold, CAST(NULL AS VARCHAR) AS event_date, CAST(NULL AS VARCHAR) AS channel
FROM trx
WHERE CAST(event_time AS DATE) BETWEEN DATE '2020-12-31' AND DATE '2022-12-31'
  AND CAST(event_time AS DATE) NOT BETWEEN DATE '2022-10-01' AND DATE '2022-12-31'
UNION ALL
SELECT client_id, event_time, amount, event_type, event_subtype, currency, src_type11, src_type12,
       dst_type11, dst_type12, src_type22, NULL, fold, event_date, channel
FROM trx_reexport WHERE CAST(event_time AS DATE) BETWEEN DATE '2022-10-01' AND DATE '2022-12-31'
