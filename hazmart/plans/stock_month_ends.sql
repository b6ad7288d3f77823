-- Hazardous stock per warehouse at the end of each of the 24 calendar months before that of the run date.
WITH months AS (
    SELECT CAST(date_trunc('month', {as_of}) - to_months(CAST(back AS INTEGER)) AS DATE) AS month_start FROM range(1, 25) AS t(back)
), states AS (
    SELECT m.month_start, c.*
    FROM months m JOIN (SELECT DISTINCT * FROM stock_change) c ON c.changed_at < m.month_start + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY m.month_start, c.stock_id ORDER BY c.change_id DESC) = 1
)
SELECT warehouse_id, month_start, COUNT(DISTINCT product_id) AS products, COUNT(*) AS records,
       CAST(SUM(qty_in_warehouse) AS BIGINT) AS qty_in_warehouse, CAST(SUM(qty_available) AS BIGINT) AS qty_available
FROM states
WHERE change_type <> 'delete' AND qty_in_warehouse > 0
  AND product_id IN (SELECT product_id FROM hazmat_classification)
GROUP BY warehouse_id, month_start
