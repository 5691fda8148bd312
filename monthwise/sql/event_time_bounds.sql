SELECT min(event_time) AS min_date, max(event_time) AS max_date FROM trx
