-- Bins and orders of products that the catalog has discontinued for a safety recall.
WITH recalled AS (
  SELECT DISTINCT stock_product_id AS product_id
  FROM catalog_product JOIN code_lookup ON code_type = 'discontinued_reason' AND code_id = discontinued_reason_id AND label = 'Safety recall'
  WHERE stock_product_id IN (SELECT product_id FROM hazmat_classification)),
picks AS (SELECT DISTINCT * FROM tran_log WHERE tran_type = '301' AND item_number IN (FROM recalled))
SELECT product_id, 'bin' AS place, warehouse_id, location_id AS reference, CAST(sum(stored_qty) AS BIGINT) AS quantity,
       CAST(NULL AS TIMESTAMP) AS last_picked_at, CAST(NULL AS VARCHAR[]) AS store_order_numbers
FROM (SELECT DISTINCT * FROM stored_item) WHERE product_id IN (FROM recalled)
GROUP BY product_id, warehouse_id, location_id
UNION ALL
SELECT item_number, 'order', warehouse_id, control_number, CAST(sum(tran_qty) AS BIGINT), max(started_at),
       coalesce((SELECT list_sort(list(DISTINCT store_order_number)) FROM warehouse_order o
                 WHERE o.order_number = control_number AND store_order_number IS NOT NULL), [])
FROM picks GROUP BY item_number, warehouse_id, control_number
