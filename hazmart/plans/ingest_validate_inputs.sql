-- Per input table: all rows, distinct whole rows and rows whose first column is NULL.
SELECT 'hazmat_classification' AS table_name, COUNT(*) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM hazmat_classification)) AS distinct_rows,
       COUNT(*) FILTER (WHERE product_id IS NULL) AS null_first_column
FROM hazmat_classification
UNION ALL
SELECT 'inventory_quantity' AS table_name, COUNT(*) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventory_quantity)) AS distinct_rows,
       COUNT(*) FILTER (WHERE product_id IS NULL) AS null_first_column
FROM inventory_quantity
UNION ALL
SELECT 'tran_log' AS table_name, COUNT(*) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM tran_log)) AS distinct_rows,
       COUNT(*) FILTER (WHERE tran_log_id IS NULL) AS null_first_column
FROM tran_log
UNION ALL
SELECT 'warehouse_order' AS table_name, COUNT(*) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM warehouse_order)) AS distinct_rows,
       COUNT(*) FILTER (WHERE order_id IS NULL) AS null_first_column
FROM warehouse_order
UNION ALL
SELECT 'stored_item' AS table_name, COUNT(*) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stored_item)) AS distinct_rows,
       COUNT(*) FILTER (WHERE item_id IS NULL) AS null_first_column
FROM stored_item
UNION ALL
SELECT 'supplier_price' AS table_name, COUNT(*) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM supplier_price)) AS distinct_rows,
       COUNT(*) FILTER (WHERE product_id IS NULL) AS null_first_column
FROM supplier_price
UNION ALL
SELECT 'catalog_product' AS table_name, COUNT(*) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM catalog_product)) AS distinct_rows,
       COUNT(*) FILTER (WHERE sku IS NULL) AS null_first_column
FROM catalog_product
UNION ALL
SELECT 'supplier_part' AS table_name, COUNT(*) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM supplier_part)) AS distinct_rows,
       COUNT(*) FILTER (WHERE sku IS NULL) AS null_first_column
FROM supplier_part
UNION ALL
SELECT 'supplier_master' AS table_name, COUNT(*) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM supplier_master)) AS distinct_rows,
       COUNT(*) FILTER (WHERE supplier_id IS NULL) AS null_first_column
FROM supplier_master
UNION ALL
SELECT 'warehouse_site' AS table_name, COUNT(*) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM warehouse_site)) AS distinct_rows,
       COUNT(*) FILTER (WHERE warehouse_id IS NULL) AS null_first_column
FROM warehouse_site
UNION ALL
SELECT 'bin_location' AS table_name, COUNT(*) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bin_location)) AS distinct_rows,
       COUNT(*) FILTER (WHERE warehouse_id IS NULL) AS null_first_column
FROM bin_location
UNION ALL
SELECT 'code_lookup' AS table_name, COUNT(*) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM code_lookup)) AS distinct_rows,
       COUNT(*) FILTER (WHERE code_type IS NULL) AS null_first_column
FROM code_lookup
