-- needs: shipping_details
-- The twenty hazardous products picked in the largest quantity, ties kept.
WITH t AS (
    SELECT item_number, CAST(SUM(tran_qty) AS BIGINT) AS total_qty, COUNT(DISTINCT order_number) AS orders
    FROM shipping_details
    GROUP BY item_number
    HAVING SUM(tran_qty) IS NOT NULL
), r AS (
    SELECT a.*, CAST(1 + (SELECT COUNT(*) FROM t b WHERE b.total_qty > a.total_qty) AS INTEGER) AS qty_rank
    FROM t a
)
SELECT * FROM r WHERE qty_rank <= 20
