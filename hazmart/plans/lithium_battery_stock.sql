-- needs: quantity_on_hand
-- Stock per warehouse of products whose maximum lithium-battery declaration is exactly 'Yes'.
SELECT warehouse_id,
       COUNT(DISTINCT product_id) AS products,
       CAST(SUM(qty_in_warehouse) AS BIGINT) AS qty_in_warehouse,
       CAST(SUM(gross_value) AS DECIMAL(38, 2)) AS gross_value
FROM quantity_on_hand
WHERE product_id IN (SELECT product_id FROM hazmat_classification
                     GROUP BY product_id HAVING MAX(lithium_battery) = 'Yes')
GROUP BY warehouse_id
