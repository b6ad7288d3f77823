-- needs: shipping_details
-- Cumulative hazardous pick quantity per warehouse label, month by month.
WITH m AS (
    SELECT warehouse_label, month_start, CAST(COALESCE(SUM(tran_qty), 0) AS BIGINT) AS qty
    FROM shipping_details GROUP BY warehouse_label, month_start
)
SELECT a.warehouse_label, a.month_start, a.qty,
       CAST((SELECT SUM(b.qty) FROM m b
             WHERE b.warehouse_label IS NOT DISTINCT FROM a.warehouse_label
               AND b.month_start <= a.month_start) AS BIGINT) AS running_qty
FROM m a
