-- needs: shipping_details
-- Products with at least one percent of the hazardous pick lines, with their share of lines.
SELECT item_number, CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM shipping_details) AS est_share
FROM shipping_details
GROUP BY item_number
HAVING CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM shipping_details) >= 0.01
