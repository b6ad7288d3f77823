-- Positive hazardous stock summed per product, warehouse and owner, joined to SKU, warehouse name, owner and price.
WITH s AS (
    SELECT product_id, warehouse_id, owner_id,
           CAST(SUM(qty_in_warehouse) AS BIGINT) AS qty_in_warehouse,
           CAST(SUM(qty_on_hand) AS BIGINT) AS qty_on_hand,
           CAST(SUM(qty_on_hold) AS BIGINT) AS qty_on_hold,
           CAST(SUM(qty_available) AS BIGINT) AS qty_available,
           CAST(SUM(qty_unprocessed_adjustments) AS BIGINT) AS qty_unprocessed_adjustments,
           CAST(SUM(qty_unprocessed_cycle_count) AS BIGINT) AS qty_unprocessed_cycle_count
    FROM inventory_quantity
    WHERE qty_in_warehouse > 0 AND product_id IN (SELECT product_id FROM hazmat_classification)
    GROUP BY product_id, warehouse_id, owner_id
)
SELECT s.product_id, cp.sku, s.warehouse_id, ws.warehouse_name, s.owner_id, sm.supplier_id AS owner_supplier_id,
       sm.supplier_name, sp.unit_wholesale,
       s.qty_in_warehouse, s.qty_on_hand, s.qty_on_hold, s.qty_available,
       s.qty_unprocessed_adjustments, s.qty_unprocessed_cycle_count
FROM s
JOIN warehouse_site ws ON ws.warehouse_id = s.warehouse_id
LEFT JOIN supplier_master sm ON sm.owner_id = s.owner_id
JOIN catalog_product cp ON cp.stock_product_id = s.product_id
LEFT JOIN supplier_price sp ON sp.product_id = s.product_id AND sp.supplier_id = sm.supplier_id
