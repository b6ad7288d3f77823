-- needs: quantity_on_hand, shipping_details
-- Hazardous products in stock with no pick in the trailing window.
SELECT q.product_id,
       COUNT(DISTINCT q.warehouse_id) AS warehouses,
       CAST(SUM(q.qty_in_warehouse) AS BIGINT) AS qty_in_warehouse,
       CAST(SUM(q.gross_value) AS DECIMAL(38, 2)) AS gross_value
FROM quantity_on_hand q
WHERE NOT EXISTS (SELECT 1 FROM shipping_details s WHERE s.item_number = q.product_id)
GROUP BY q.product_id
