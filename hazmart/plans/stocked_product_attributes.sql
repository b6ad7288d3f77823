-- needs: inventory_by_location
-- Distinct product and hazard attributes of products in stock now.
SELECT DISTINCT product_id, sku, class_ref, product_name, class_id, haz_goods, un_number, battery_included,
       hazard_class, packing_group, haz_weight, lithium_battery
FROM inventory_by_location
