-- needs: shipping_details
-- Per order, the distinct hazard classes of the hazardous products picked together.
WITH o AS (
    SELECT s.order_number,
           COUNT(DISTINCT s.item_number) AS products,
           list_sort(list_distinct(list(h.hazard_class))) AS hazard_classes,
           CAST(SUM(s.tran_qty) AS BIGINT) AS qty
    FROM shipping_details s
    LEFT JOIN (SELECT product_id, MAX(hazard_class) AS hazard_class FROM hazmat_classification GROUP BY product_id) h
      ON h.product_id = s.item_number
    GROUP BY s.order_number
)
SELECT order_number, products, hazard_classes, CAST(len(hazard_classes) AS INTEGER) AS class_count, qty
FROM o
