-- needs: quantity_on_hand
-- Hazardous stock on hand per product UN number (the product's maximum declared number).
SELECT h.un_number,
       COUNT(DISTINCT q.product_id) AS products,
       COUNT(DISTINCT q.warehouse_id) AS warehouses,
       CAST(SUM(q.qty_on_hand) AS BIGINT) AS qty_on_hand
FROM quantity_on_hand q
LEFT JOIN (SELECT product_id, MAX(un_number) AS un_number FROM hazmat_classification GROUP BY product_id) h
  ON h.product_id = q.product_id
GROUP BY h.un_number
