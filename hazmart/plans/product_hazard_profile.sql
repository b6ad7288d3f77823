-- The largest declared value of every hazard attribute, per product, SKU, class and product name.
FROM hazmat_classification
SELECT product_id, sku, class_id, class_ref, product_name,
       max(haz_goods) haz_goods, max(un_number) un_number, max(battery_included) battery_included,
       max(hazard_class) hazard_class, max(packing_group) packing_group, max(haz_weight) haz_weight,
       max(lithium_battery) lithium_battery, max(battery_composition) battery_composition,
       max(cell_weight) cell_weight, max(battery_shipment) battery_shipment
GROUP BY ALL
