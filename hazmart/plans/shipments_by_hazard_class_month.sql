-- needs: shipping_details
-- Monthly hazardous picks per product hazard class across all warehouses.
SELECT h.hazard_class, s.month_start,
       COUNT(*) AS lines,
       CAST(SUM(s.tran_qty) AS BIGINT) AS qty,
       COUNT(DISTINCT s.order_number) AS orders
FROM shipping_details s
LEFT JOIN (SELECT product_id, MAX(hazard_class) AS hazard_class FROM hazmat_classification GROUP BY product_id) h
  ON h.product_id = s.item_number
GROUP BY h.hazard_class, s.month_start
