-- Hazardous picks per order type and month, live and non-live order types alike.
WITH t1 AS (
    SELECT DISTINCT
           tl.tran_log_id,
           CAST(tl.started_at AS DATE) AS start_date,
           strftime(tl.started_at, '%B %Y') AS month_name,
           tl.started_at,
           CAST(date_trunc('month', tl.started_at) AS DATE) AS month_start,
           ws.warehouse_id || ' - ' || ws.city AS warehouse_label,
           tl.item_number, tl.tran_qty, bl.hu_indicator,
           wo.order_number, wo.order_id, wo.store_order_number,
           haz.product_id AS hazmat_product_id, wo.type_id
    FROM tran_log tl
    JOIN bin_location bl ON tl.warehouse_id = bl.warehouse_id AND tl.location_id = bl.location_id
    JOIN warehouse_order wo ON tl.control_number = wo.order_number
    LEFT JOIN (SELECT DISTINCT product_id FROM hazmat_classification) haz ON haz.product_id = tl.item_number
    JOIN warehouse_site ws ON tl.warehouse_id = ws.warehouse_id
    WHERE tl.tran_type = '301'
      AND tl.started_at BETWEEN CAST({as_of} - INTERVAL 24 MONTH AS TIMESTAMP) AND CAST({as_of} AS TIMESTAMP)
)
SELECT type_id, month_start, COALESCE(type_id IN (38, 414, 416, 419), false) AS live,
       COUNT(*) AS lines, CAST(SUM(tran_qty) AS BIGINT) AS qty
FROM t1
WHERE hazmat_product_id IS NOT NULL
GROUP BY type_id, month_start
