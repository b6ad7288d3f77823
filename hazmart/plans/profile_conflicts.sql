-- Hazard attributes on which a product's declarations disagree, with the maximum value as text.
SELECT product_id, 'haz_goods' AS attribute, COUNT(DISTINCT haz_goods) AS distinct_values, CAST(MAX(haz_goods) AS VARCHAR) AS max_value
FROM hazmat_classification GROUP BY product_id HAVING COUNT(DISTINCT haz_goods) >= 2
UNION ALL
SELECT product_id, 'un_number' AS attribute, COUNT(DISTINCT un_number) AS distinct_values, CAST(MAX(un_number) AS VARCHAR) AS max_value
FROM hazmat_classification GROUP BY product_id HAVING COUNT(DISTINCT un_number) >= 2
UNION ALL
SELECT product_id, 'battery_included' AS attribute, COUNT(DISTINCT battery_included) AS distinct_values, CAST(MAX(battery_included) AS VARCHAR) AS max_value
FROM hazmat_classification GROUP BY product_id HAVING COUNT(DISTINCT battery_included) >= 2
UNION ALL
SELECT product_id, 'hazard_class' AS attribute, COUNT(DISTINCT hazard_class) AS distinct_values, CAST(MAX(hazard_class) AS VARCHAR) AS max_value
FROM hazmat_classification GROUP BY product_id HAVING COUNT(DISTINCT hazard_class) >= 2
UNION ALL
SELECT product_id, 'packing_group' AS attribute, COUNT(DISTINCT packing_group) AS distinct_values, CAST(MAX(packing_group) AS VARCHAR) AS max_value
FROM hazmat_classification GROUP BY product_id HAVING COUNT(DISTINCT packing_group) >= 2
UNION ALL
SELECT product_id, 'haz_weight' AS attribute, COUNT(DISTINCT haz_weight) AS distinct_values, CAST(MAX(haz_weight) AS VARCHAR) AS max_value
FROM hazmat_classification GROUP BY product_id HAVING COUNT(DISTINCT haz_weight) >= 2
UNION ALL
SELECT product_id, 'lithium_battery' AS attribute, COUNT(DISTINCT lithium_battery) AS distinct_values, CAST(MAX(lithium_battery) AS VARCHAR) AS max_value
FROM hazmat_classification GROUP BY product_id HAVING COUNT(DISTINCT lithium_battery) >= 2
UNION ALL
SELECT product_id, 'battery_composition' AS attribute, COUNT(DISTINCT battery_composition) AS distinct_values, CAST(MAX(battery_composition) AS VARCHAR) AS max_value
FROM hazmat_classification GROUP BY product_id HAVING COUNT(DISTINCT battery_composition) >= 2
UNION ALL
SELECT product_id, 'cell_weight' AS attribute, COUNT(DISTINCT cell_weight) AS distinct_values, CAST(MAX(cell_weight) AS VARCHAR) AS max_value
FROM hazmat_classification GROUP BY product_id HAVING COUNT(DISTINCT cell_weight) >= 2
UNION ALL
SELECT product_id, 'battery_shipment' AS attribute, COUNT(DISTINCT battery_shipment) AS distinct_values, CAST(MAX(battery_shipment) AS VARCHAR) AS max_value
FROM hazmat_classification GROUP BY product_id HAVING COUNT(DISTINCT battery_shipment) >= 2
