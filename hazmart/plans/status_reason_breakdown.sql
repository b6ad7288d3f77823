-- needs: product_catalog
-- Hazardous SKUs per catalog status and status reason.
SELECT status_name, status_reason, COUNT(DISTINCT sku) AS skus, COUNT(DISTINCT supplier_id) AS suppliers
FROM product_catalog
WHERE sku IN (SELECT sku FROM hazmat_classification)
GROUP BY status_name, status_reason
