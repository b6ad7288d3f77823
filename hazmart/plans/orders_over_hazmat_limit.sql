-- needs: shipping_details
-- Orders whose total hazardous pick quantity exceeds the limit.
SELECT order_number, CAST(SUM(tran_qty) AS BIGINT) AS total_hazmat_qty, COUNT(*) AS lines
FROM shipping_details
GROUP BY order_number
HAVING SUM(tran_qty) > {limit}
