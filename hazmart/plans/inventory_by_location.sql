-- needs: quantity_on_hand, product_hazard_profile, storage_locations
-- Stock rows times hazard profiles of the product times its bins in the warehouse (or one row without a bin).
SELECT stock.*, profile.class_ref, profile.product_name, profile.haz_goods, profile.class_id,
       profile.* EXCLUDE (product_id, sku, class_id, class_ref, product_name, haz_goods), bins.location_id
FROM quantity_on_hand stock
JOIN product_hazard_profile profile USING (product_id)
LEFT JOIN storage_locations bins USING (product_id, warehouse_id)
