SELECT * FROM dialog WHERE CAST(event_time AS DATE) BETWEEN DATE '2020-12-31' AND DATE '2022-12-31'
