-- needs: quantity_on_hand, inventory_by_location, shipping_details, shipment_report, supplier_details
-- Row counts of the five reporting tables of one refresh.
SELECT 'quantity_on_hand' AS mart, COUNT(*) AS row_count FROM quantity_on_hand
UNION ALL SELECT 'inventory_by_location', COUNT(*) FROM inventory_by_location
UNION ALL SELECT 'shipping_details', COUNT(*) FROM shipping_details
UNION ALL SELECT 'shipment_report', COUNT(*) FROM shipment_report
UNION ALL SELECT 'supplier_details', COUNT(*) FROM supplier_details
