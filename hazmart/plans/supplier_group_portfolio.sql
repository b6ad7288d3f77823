-- needs: supplier_details, supplier_parent_rollup
-- Live hazardous SKUs rolled up to each supplier group's top parent.
SELECT COALESCE(r.top_supplier_id, d.supplier_id) AS top_supplier_id,
       COUNT(DISTINCT d.supplier_id) AS suppliers,
       COUNT(DISTINCT d.sku) AS skus,
       COUNT(DISTINCT d.hazard_class) AS hazard_classes
FROM supplier_details d
LEFT JOIN supplier_parent_rollup r ON r.supplier_id = d.supplier_id
WHERE d.supplier_id IS NOT NULL
GROUP BY 1
