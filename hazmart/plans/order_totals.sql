-- needs: shipping_details
-- Hazardous quantity picked per order number within the trailing window.
SELECT order_number, CAST(SUM(tran_qty) AS BIGINT) AS total_hazmat_qty
FROM shipping_details
GROUP BY order_number
