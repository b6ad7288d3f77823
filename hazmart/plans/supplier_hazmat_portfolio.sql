-- needs: supplier_details
-- Per supplier: live hazardous SKUs, active SKUs, hazard classes and UN numbers.
SELECT supplier_id, supplier_name,
       COUNT(DISTINCT sku) AS skus,
       COUNT(DISTINCT sku) FILTER (WHERE is_active) AS active_skus,
       COUNT(DISTINCT hazard_class) AS hazard_classes,
       COUNT(DISTINCT un_number) AS un_numbers
FROM supplier_details
GROUP BY supplier_id, supplier_name
