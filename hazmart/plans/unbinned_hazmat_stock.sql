-- needs: quantity_on_hand, storage_locations
-- Hazardous stock per product and warehouse with no listed storage bin.
SELECT q.product_id, q.warehouse_id,
       q.warehouse_id IN ('02', '03', '05', '08', '09', '10', '11', '12', '13', '14', '15', '16', '17', '18', '19', '20', '21', '22', '23', '24', '25', '26', '27', '28', '29', '30', '31', '32', '33', '34', '35', '36', '37', '38', '39', '40', '41', '42', '44', '47', '48', '49') AS in_allowlist,
       CAST(SUM(q.qty_in_warehouse) AS BIGINT) AS qty_in_warehouse
FROM quantity_on_hand q
WHERE NOT EXISTS (SELECT 1 FROM storage_locations l
                  WHERE l.product_id = q.product_id AND l.warehouse_id = q.warehouse_id)
GROUP BY q.product_id, q.warehouse_id
