-- Distinct picks of any product for live orders in the trailing 24 months before the run date.
SELECT DISTINCT
       tl.tran_log_id,
       CAST(tl.started_at AS DATE) AS start_date,
       strftime(tl.started_at, '%B %Y') AS month_name,
       tl.started_at,
       CAST(date_trunc('month', tl.started_at) AS DATE) AS month_start,
       ws.warehouse_id || ' - ' || ws.city AS warehouse_label,
       tl.item_number, tl.tran_qty, bl.hu_indicator,
       wo.order_number, wo.order_id, wo.store_order_number
FROM tran_log tl
JOIN bin_location bl ON tl.warehouse_id = bl.warehouse_id AND tl.location_id = bl.location_id
JOIN warehouse_order wo ON tl.control_number = wo.order_number
JOIN warehouse_site ws ON tl.warehouse_id = ws.warehouse_id
WHERE tl.tran_type = '301'
  AND tl.started_at BETWEEN CAST({as_of} - INTERVAL 24 MONTH AS TIMESTAMP) AND CAST({as_of} AS TIMESTAMP)
  AND wo.type_id IN (38, 414, 416, 419)
