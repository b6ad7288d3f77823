-- needs: shipping_details
-- Monthly hazardous picks split by the bin's handling-unit indicator.
SELECT month_start, hu_indicator, COUNT(*) AS lines, CAST(SUM(tran_qty) AS BIGINT) AS qty
FROM shipping_details
GROUP BY month_start, hu_indicator
