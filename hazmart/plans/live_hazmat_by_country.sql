-- needs: supplier_details
-- Live hazardous SKUs, their suppliers and lithium-battery SKUs per product country.
SELECT country_id, country_name,
       COUNT(DISTINCT sku) AS skus,
       COUNT(DISTINCT supplier_id) AS suppliers,
       COUNT(DISTINCT sku) FILTER (WHERE lithium_battery = 'Yes') AS battery_skus
FROM supplier_details
GROUP BY country_id, country_name
