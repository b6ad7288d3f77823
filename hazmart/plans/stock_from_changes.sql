-- needs: inventory_quantity, quantity_on_hand
-- The quantity table over the stock records that exist now according to their changes.
SELECT * FROM quantity_on_hand
