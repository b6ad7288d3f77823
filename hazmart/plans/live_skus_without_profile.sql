-- needs: product_catalog, supplier_hazard_profile
-- Live hazardous SKU and supplier pairs with no hazard declaration from that supplier.
SELECT DISTINCT c.sku, c.supplier_id, c.supplier_name
FROM product_catalog c
WHERE c.status_name = 'Live Product'
  AND c.sku IN (SELECT sku FROM hazmat_classification)
  AND NOT EXISTS (SELECT 1 FROM supplier_hazard_profile p WHERE p.sku = c.sku AND p.supplier_id = c.supplier_id)
