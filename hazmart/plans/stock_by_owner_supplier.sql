-- needs: quantity_on_hand
-- Hazardous stock totals per owning supplier; unknown owners form one group.
SELECT owner_supplier_id, supplier_name,
       COUNT(DISTINCT product_id) AS products,
       COUNT(DISTINCT warehouse_id) AS warehouses,
       CAST(SUM(qty_in_warehouse) AS BIGINT) AS qty_in_warehouse,
       CAST(SUM(total_value) AS DECIMAL(38, 2)) AS total_value
FROM quantity_on_hand
GROUP BY owner_supplier_id, supplier_name
