-- How late hazardous picks of the trailing window were logged, per warehouse and month (each log id once).
WITH ids AS (
    SELECT DISTINCT tran_log_id, warehouse_id, started_at, logged_at
    FROM tran_log
    WHERE tran_type = '301'
      AND started_at BETWEEN CAST({as_of} - INTERVAL 24 MONTH AS TIMESTAMP) AND CAST({as_of} AS TIMESTAMP)
      AND item_number IN (SELECT product_id FROM hazmat_classification)
), lags AS (
    SELECT warehouse_id, CAST(date_trunc('month', started_at) AS DATE) AS month_start,
           date_diff('microsecond', started_at, logged_at) AS lag
    FROM ids
), m AS (
    SELECT warehouse_id, month_start, COUNT(*) AS picks,
           COUNT(*) FILTER (WHERE lag > 24 * 3600000000) AS late_picks,
           COUNT(*) FILTER (WHERE lag > 21 * 24 * 3600000000) AS beyond_lateness,
           MAX(lag) AS max_lag
    FROM lags
    GROUP BY warehouse_id, month_start
)
SELECT warehouse_id, month_start, picks, late_picks, beyond_lateness,
       CAST(max_lag AS DOUBLE) / 3600000000.0 AS max_lag_hours,
       CAST(late_picks AS DOUBLE) / CAST(picks AS DOUBLE) AS late_share
FROM m
