-- needs: shipping_details
-- Hazardous picks per product UN number over the trailing window.
SELECT h.un_number,
       COUNT(*) AS lines,
       CAST(SUM(s.tran_qty) AS BIGINT) AS qty,
       COUNT(DISTINCT s.order_number) AS orders,
       COUNT(DISTINCT s.item_number) AS products
FROM shipping_details s
LEFT JOIN (SELECT product_id, MAX(un_number) AS un_number FROM hazmat_classification GROUP BY product_id) h
  ON h.product_id = s.item_number
GROUP BY h.un_number
