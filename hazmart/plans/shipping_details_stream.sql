-- needs: shipping_details
-- Hazardous pick details after the whole log has streamed in, for a fixed run date.
SELECT * FROM shipping_details
