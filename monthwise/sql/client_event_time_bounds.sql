SELECT client_id, min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       CAST(count(*) AS BIGINT) AS n_rows
FROM trx GROUP BY client_id
