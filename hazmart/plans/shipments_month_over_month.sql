-- needs: shipping_details
-- Monthly hazardous pick quantity per warehouse label against the calendar month before.
WITH m AS (
    SELECT warehouse_label, month_start, CAST(SUM(tran_qty) AS BIGINT) AS qty
    FROM shipping_details GROUP BY warehouse_label, month_start
)
SELECT a.warehouse_label, a.month_start, a.qty, b.qty AS prev_qty, a.qty - b.qty AS change
FROM m a
LEFT JOIN m b
  ON b.warehouse_label IS NOT DISTINCT FROM a.warehouse_label
 AND b.month_start = CAST(a.month_start - INTERVAL 1 MONTH AS DATE)
