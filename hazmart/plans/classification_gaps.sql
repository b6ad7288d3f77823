-- Hazardous products with attributes never declared in any of their rows.
SELECT product_id, declarations, null_attributes
FROM (
    SELECT product_id, COUNT(*) AS declarations,
           list_filter([
        CASE WHEN MAX(haz_goods) IS NULL THEN 'haz_goods' END,
        CASE WHEN MAX(un_number) IS NULL THEN 'un_number' END,
        CASE WHEN MAX(battery_included) IS NULL THEN 'battery_included' END,
        CASE WHEN MAX(hazard_class) IS NULL THEN 'hazard_class' END,
        CASE WHEN MAX(packing_group) IS NULL THEN 'packing_group' END,
        CASE WHEN MAX(haz_weight) IS NULL THEN 'haz_weight' END,
        CASE WHEN MAX(lithium_battery) IS NULL THEN 'lithium_battery' END,
        CASE WHEN MAX(battery_composition) IS NULL THEN 'battery_composition' END,
        CASE WHEN MAX(cell_weight) IS NULL THEN 'cell_weight' END,
        CASE WHEN MAX(battery_shipment) IS NULL THEN 'battery_shipment' END
           ], lambda x: x IS NOT NULL) AS null_attributes
    FROM hazmat_classification
    GROUP BY product_id
) t
WHERE len(null_attributes) > 0
