-- needs: storage_locations
-- Hazard classes stored together in each reported storage bin.
WITH b AS (
    SELECT l.warehouse_id, l.location_id,
           COUNT(DISTINCT l.product_id) AS products,
           list_sort(list_distinct(list(h.hazard_class))) AS hazard_classes
    FROM storage_locations l
    LEFT JOIN (SELECT product_id, MAX(hazard_class) AS hazard_class FROM hazmat_classification GROUP BY product_id) h
      ON h.product_id = l.product_id
    GROUP BY l.warehouse_id, l.location_id
)
SELECT warehouse_id, location_id, products, hazard_classes, CAST(len(hazard_classes) AS INTEGER) AS class_count
FROM b
