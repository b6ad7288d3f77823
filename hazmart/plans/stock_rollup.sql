-- needs: quantity_on_hand
-- Quantity sums and net quantities per stock key (the quantity table without its values).
SELECT product_id, sku, warehouse_id, warehouse_name, unit_wholesale, owner_supplier_id, supplier_name,
       qty_in_warehouse, qty_on_hand, qty_on_hold, qty_available, qty_unprocessed_adjustments,
       qty_unprocessed_cycle_count, qty_actual, qty_actual_less_cycle
FROM quantity_on_hand
