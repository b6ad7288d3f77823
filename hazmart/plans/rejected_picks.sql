-- needs: shipping_details
-- Hazardous picks in the window without a shipping row, but for those of orders that are known and never live.
SELECT DISTINCT l.tran_log_id, l.started_at, l.logged_at, l.warehouse_id, l.location_id, l.control_number, l.item_number, l.tran_qty,
       list_filter([CASE WHEN NOT EXISTS (FROM bin_location b WHERE b.warehouse_id = l.warehouse_id AND b.location_id = l.location_id) THEN 'no_bin' END,
                    CASE WHEN NOT EXISTS (FROM warehouse_order o WHERE o.order_number = l.control_number) THEN 'no_order' END,
                    CASE WHEN NOT EXISTS (FROM warehouse_site s WHERE s.warehouse_id = l.warehouse_id) THEN 'no_warehouse' END],
                   lambda reason: reason IS NOT NULL) AS reasons
FROM tran_log l
WHERE l.tran_type = '301'
  AND l.started_at BETWEEN CAST({as_of} - INTERVAL 24 MONTH AS TIMESTAMP) AND CAST({as_of} AS TIMESTAMP)
  AND l.item_number IN (SELECT product_id FROM hazmat_classification)
  AND l.tran_log_id NOT IN (SELECT tran_log_id FROM shipping_details)
  AND (l.control_number NOT IN (SELECT order_number FROM warehouse_order)
       OR l.control_number IN (SELECT order_number FROM warehouse_order WHERE type_id IN (38, 414, 416, 419)))
