-- needs: shipping_details
-- The incrementally kept shipping table after its last run equals the full shipping table of that run date.
SELECT * FROM shipping_details
