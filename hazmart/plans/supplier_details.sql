-- needs: product_catalog, supplier_hazard_profile
-- Live catalog rows beside what the row's own supplier declared for the SKU.
SELECT live.*, declared.product_id, declared.sku AS profile_sku, declared.class_id AS profile_class_id,
       declared.class_ref AS profile_class_ref, declared.supplier_id AS profile_supplier_id,
       declared.supplier_name AS profile_supplier_name,
       declared.* EXCLUDE (product_id, sku, class_id, class_ref, supplier_id, supplier_name)
FROM (FROM product_catalog WHERE status_name = 'Live Product') live, supplier_hazard_profile declared
WHERE live.sku = declared.sku AND live.supplier_id = declared.supplier_id
