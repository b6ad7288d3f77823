-- needs: quantity_on_hand
-- Hazardous stock rows without a wholesale price.
SELECT product_id, sku, warehouse_id, warehouse_name, owner_supplier_id, supplier_name, qty_in_warehouse
FROM quantity_on_hand
WHERE unit_wholesale IS NULL
