-- needs: quantity_on_hand
-- Hazardous stock totals per warehouse: products, quantities, value and unpriced rows.
SELECT warehouse_id, warehouse_name,
       COUNT(DISTINCT product_id) AS products,
       CAST(SUM(qty_in_warehouse) AS BIGINT) AS qty_in_warehouse,
       CAST(SUM(qty_available) AS BIGINT) AS qty_available,
       CAST(SUM(gross_value) AS DECIMAL(38, 2)) AS gross_value,
       COUNT(*) FILTER (WHERE unit_wholesale IS NULL) AS unpriced_rows
FROM quantity_on_hand
GROUP BY warehouse_id, warehouse_name
