-- needs: quantity_on_hand, product_hazard_profile, storage_locations
-- Location-table rows that each stock row of a product and warehouse expands into.
WITH s AS (
    SELECT product_id, warehouse_id, COUNT(*) AS stock_rows FROM quantity_on_hand GROUP BY product_id, warehouse_id
), c AS (
    SELECT s.*,
           (SELECT COUNT(*) FROM product_hazard_profile p WHERE p.product_id = s.product_id) AS profiles,
           (SELECT COUNT(*) FROM storage_locations l
            WHERE l.product_id = s.product_id AND l.warehouse_id = s.warehouse_id) AS bins
    FROM s
)
SELECT product_id, warehouse_id, stock_rows, profiles, bins,
       profiles * GREATEST(1, bins) AS rows_per_stock_row
FROM c
