-- needs: shipping_details, quantity_on_hand
-- Hazardous products picked in the window with no positive stock now.
SELECT item_number, CAST(SUM(tran_qty) AS BIGINT) AS qty, COUNT(*) AS lines, MAX(started_at) AS last_started_at
FROM shipping_details s
WHERE NOT EXISTS (SELECT 1 FROM quantity_on_hand q WHERE q.product_id = s.item_number)
GROUP BY item_number
