-- needs: quantity_on_hand
-- Hazardous stock per warehouse and product hazard class (the product's maximum declared class).
SELECT q.warehouse_id, h.hazard_class,
       COUNT(DISTINCT q.product_id) AS products,
       CAST(SUM(q.qty_in_warehouse) AS BIGINT) AS qty_in_warehouse,
       CAST(SUM(q.gross_value) AS DECIMAL(38, 2)) AS gross_value
FROM quantity_on_hand q
LEFT JOIN (SELECT product_id, MAX(hazard_class) AS hazard_class FROM hazmat_classification GROUP BY product_id) h
  ON h.product_id = q.product_id
GROUP BY q.warehouse_id, h.hazard_class
