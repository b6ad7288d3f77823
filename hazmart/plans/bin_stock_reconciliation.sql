-- Quantities in bins count plus, those in the stock snapshot minus; the sum per product and warehouse is the difference.
WITH reported AS (SELECT DISTINCT warehouse_id FROM warehouse_site WHERE warehouse_id IN (
  '02', '03', '05', '08', '09', '10', '11', '12', '13', '14', '15', '16', '17', '18', '19', '20', '21', '22', '23', '24', '25',
  '26', '27', '28', '29', '30', '31', '32', '33', '34', '35', '36', '37', '38', '39', '40', '41', '42', '44', '47', '48', '49')),
quantities AS (
  SELECT product_id, warehouse_id, location_id, stored_qty AS binned, NULL AS stocked FROM (SELECT DISTINCT * FROM stored_item)
  UNION ALL
  SELECT product_id, warehouse_id, NULL, NULL, qty_in_warehouse FROM inventory_quantity WHERE qty_in_warehouse > 0)
SELECT product_id, warehouse_id, count(DISTINCT location_id) AS bins, CAST(sum(binned) AS BIGINT) AS binned_qty,
       CAST(sum(stocked) AS BIGINT) AS stock_qty, CAST(coalesce(sum(binned), 0) - coalesce(sum(stocked), 0) AS BIGINT) AS difference
FROM quantities
WHERE product_id IN (SELECT product_id FROM hazmat_classification) AND warehouse_id IN (FROM reported)
GROUP BY product_id, warehouse_id
