WITH rows AS (
    SELECT client_id, CAST(event_time AS DATE) AS d, CAST(amount AS DOUBLE) AS amount, event_type, CAST(NULL AS TIMESTAMP) AS delivered_at FROM trx
    UNION ALL
    SELECT client_id, CAST(event_time AS DATE), amount, event_type, delivered_at FROM trx_late
), asked AS (
    SELECT DISTINCT client_id, decided_at FROM targets
), known AS (
    SELECT a.client_id, a.decided_at, r.d, r.amount, r.event_type, max(r.d) OVER (PARTITION BY a.client_id, a.decided_at) AS feature_day
    FROM asked a JOIN rows r
      ON r.client_id = a.client_id AND r.d BETWEEN DATE '2020-12-31' AND DATE '2022-12-31'
     AND r.d < CAST(a.decided_at AS DATE) AND (r.delivered_at IS NULL OR r.delivered_at < a.decided_at)
), f AS (
    SELECT client_id, decided_at, feature_day, avg(amount) AS avg_amount, coalesce(sum(amount), 0) AS sum_amount, count(event_type) AS txn_count
    FROM known WHERE d > feature_day - INTERVAL 1 MONTH GROUP BY ALL
)
SELECT t.*, f.feature_day, f.avg_amount, f.sum_amount, f.txn_count
FROM targets t LEFT JOIN f ON f.client_id = t.client_id AND f.decided_at = t.decided_at
