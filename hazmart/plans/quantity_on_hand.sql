-- Quantity and wholesale value of hazardous stock per product, SKU, warehouse, unit price and owning supplier.
WITH stock AS (
    SELECT iq.product_id, cp.sku, iq.warehouse_id, ws.warehouse_name, sp.unit_wholesale,
           sm.supplier_id AS owner_supplier_id, sm.supplier_name,
           iq.qty_in_warehouse, iq.qty_on_hand, iq.qty_on_hold, iq.qty_available,
           iq.qty_unprocessed_adjustments, iq.qty_unprocessed_cycle_count
    FROM inventory_quantity iq
    LEFT JOIN supplier_master sm ON iq.owner_id = sm.owner_id
    JOIN catalog_product cp ON cp.stock_product_id = iq.product_id
    JOIN warehouse_site ws ON ws.warehouse_id = iq.warehouse_id
    LEFT JOIN supplier_price sp ON sp.product_id = iq.product_id AND sp.supplier_id = sm.supplier_id
    WHERE iq.product_id IN (SELECT product_id FROM hazmat_classification)
      AND iq.qty_in_warehouse > 0
), sums AS (
    SELECT product_id, sku, warehouse_id, warehouse_name, unit_wholesale, owner_supplier_id, supplier_name,
           CAST(SUM(qty_in_warehouse) AS BIGINT) AS qty_in_warehouse,
           CAST(SUM(qty_on_hand) AS BIGINT) AS qty_on_hand,
           CAST(SUM(qty_on_hold) AS BIGINT) AS qty_on_hold,
           CAST(SUM(qty_available) AS BIGINT) AS qty_available,
           CAST(SUM(qty_unprocessed_adjustments) AS BIGINT) AS qty_unprocessed_adjustments,
           CAST(SUM(qty_unprocessed_cycle_count) AS BIGINT) AS qty_unprocessed_cycle_count
    FROM stock
    GROUP BY product_id, sku, warehouse_id, warehouse_name, unit_wholesale, owner_supplier_id, supplier_name
)
SELECT product_id, sku, warehouse_id, warehouse_name, unit_wholesale,
       CAST(CAST(unit_wholesale AS DECIMAL(38, 2)) * qty_in_warehouse AS DECIMAL(38, 2)) AS gross_value,
       owner_supplier_id, supplier_name,
       qty_in_warehouse, qty_on_hand, qty_on_hold, qty_available,
       qty_unprocessed_adjustments, qty_unprocessed_cycle_count,
       qty_in_warehouse - qty_unprocessed_adjustments AS qty_actual,
       qty_in_warehouse - qty_unprocessed_adjustments - qty_unprocessed_cycle_count AS qty_actual_less_cycle,
       CAST(CAST(unit_wholesale AS DECIMAL(38, 2)) * qty_available AS DECIMAL(38, 2)) AS available_value,
       CAST(CAST(unit_wholesale AS DECIMAL(38, 2)) * (qty_in_warehouse - qty_unprocessed_adjustments) AS DECIMAL(38, 2)) AS total_value,
       CAST(CAST(unit_wholesale AS DECIMAL(38, 2))
            * (qty_in_warehouse - qty_unprocessed_adjustments - qty_unprocessed_cycle_count) AS DECIMAL(38, 2)) AS total_value_less_cycle
FROM sums
