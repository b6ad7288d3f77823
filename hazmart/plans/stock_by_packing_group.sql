-- needs: quantity_on_hand
-- Hazardous stock per warehouse and the product's most severe declared packing group (I before II before III).
WITH g AS (
    SELECT product_id,
           MIN(CASE upper(trim(packing_group)) WHEN 'I' THEN 1 WHEN 'II' THEN 2 WHEN 'III' THEN 3 END) AS severity
    FROM hazmat_classification
    GROUP BY product_id
)
SELECT q.warehouse_id,
       CASE g.severity WHEN 1 THEN 'I' WHEN 2 THEN 'II' WHEN 3 THEN 'III' END AS packing_group,
       COUNT(DISTINCT q.product_id) AS products,
       CAST(SUM(q.qty_in_warehouse) AS BIGINT) AS qty_in_warehouse,
       CAST(SUM(q.gross_value) AS DECIMAL(38, 2)) AS gross_value
FROM quantity_on_hand q
LEFT JOIN g ON g.product_id = q.product_id
GROUP BY 1, 2
