-- needs: quantity_on_hand, shipping_details
-- Days the available hazardous stock of each product lasts at its pick rate of the last 90 days.
WITH s AS (
    SELECT product_id, CAST(SUM(qty_available) AS BIGINT) AS qty_available
    FROM quantity_on_hand GROUP BY product_id
), p AS (
    SELECT item_number, SUM(tran_qty) AS picked
    FROM shipping_details
    WHERE started_at >= CAST({as_of} - INTERVAL 90 DAY AS TIMESTAMP)
    GROUP BY item_number
)
SELECT s.product_id, s.qty_available,
       CAST(COALESCE(p.picked, 0) AS BIGINT) AS picked_90d,
       CASE WHEN COALESCE(p.picked, 0) > 0 AND s.qty_available IS NOT NULL
            THEN CAST(s.qty_available AS DOUBLE) * 90 / CAST(p.picked AS DOUBLE) END AS days_of_cover
FROM s LEFT JOIN p ON p.item_number = s.product_id
