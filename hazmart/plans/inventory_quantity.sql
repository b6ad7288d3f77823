-- The stock records that exist now, in the columns of the stock snapshot, rebuilt from their changes.
SELECT product_id, warehouse_id, owner_id, qty_in_warehouse, qty_on_hand, qty_on_hold, qty_available,
       qty_unprocessed_adjustments, qty_unprocessed_cycle_count
FROM (
    SELECT * FROM (SELECT DISTINCT * FROM stock_change)
    QUALIFY row_number() OVER (PARTITION BY stock_id ORDER BY change_id DESC) = 1
)
WHERE change_type <> 'delete'
