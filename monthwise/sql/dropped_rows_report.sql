SELECT *, CASE WHEN event_time IS NULL THEN 'null_event_time' ELSE 'outside_calendar' END AS reason
FROM trx
WHERE event_time IS NULL OR CAST(event_time AS DATE) NOT BETWEEN DATE '2020-12-31' AND DATE '2022-12-31'
