-- needs: shipping_details
-- Each month's hazardous picks as published at its end, when some had not arrived yet, and as known now.
WITH arrivals AS (
    SELECT tran_log_id, MIN(arrived_at) AS arrived_at FROM log_delivery GROUP BY tran_log_id
), picks AS (
    SELECT DISTINCT tl.tran_log_id, tl.warehouse_id, tl.tran_qty, a.arrived_at,
           CAST(date_trunc('month', tl.started_at) AS DATE) AS month_start
    FROM tran_log tl LEFT JOIN arrivals a USING (tran_log_id)
    WHERE tl.tran_log_id IN (SELECT tran_log_id FROM shipping_details)
), marked AS (
    SELECT *, COALESCE(arrived_at < month_start + INTERVAL 1 MONTH, FALSE) AS published
    FROM picks WHERE month_start + INTERVAL 1 MONTH <= {as_of}
)
SELECT warehouse_id, month_start,
       COUNT(*) FILTER (WHERE published) AS picks_published, COUNT(*) AS picks_now,
       CAST(COALESCE(SUM(tran_qty) FILTER (WHERE published), 0) AS BIGINT) AS qty_published,
       CAST(COALESCE(SUM(tran_qty), 0) AS BIGINT) AS qty_now,
       MAX(arrived_at) AS last_arrived_at
FROM marked
GROUP BY warehouse_id, month_start
