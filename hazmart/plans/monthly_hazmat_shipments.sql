-- needs: shipping_details
-- Monthly hazardous picks per warehouse label: lines, orders, products and quantity.
SELECT warehouse_label, month_start,
       COUNT(*) AS lines,
       COUNT(DISTINCT order_number) AS orders,
       COUNT(DISTINCT item_number) AS products,
       CAST(SUM(tran_qty) AS BIGINT) AS qty
FROM shipping_details
GROUP BY warehouse_label, month_start
