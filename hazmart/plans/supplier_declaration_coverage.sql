-- needs: product_catalog
-- Live hazardous SKUs per supplier, and how many of them have a declaration of that supplier.
SELECT supplier_id, max(supplier_name) AS supplier_name, count(DISTINCT sku) AS live_skus,
       count(DISTINCT sku) FILTER (WHERE declared) AS declared_skus, declared_skus / live_skus AS coverage
FROM (SELECT c.*, EXISTS (FROM hazmat_classification h WHERE h.sku = c.sku AND h.supplier_id = c.supplier_id) AS declared
      FROM product_catalog c WHERE c.status_name = 'Live Product' AND c.sku IN (SELECT sku FROM hazmat_classification))
GROUP BY supplier_id
