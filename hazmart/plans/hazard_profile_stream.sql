-- needs: product_hazard_profile
-- Product hazard profiles after every declaration has arrived.
SELECT * FROM product_hazard_profile
