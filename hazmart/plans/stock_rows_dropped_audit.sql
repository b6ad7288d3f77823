-- Hazardous inventory rows per first reason they do not reach the quantity table.
SELECT reason, COUNT(*) AS "rows", CAST(SUM(qty_in_warehouse) AS BIGINT) AS qty_in_warehouse
FROM (
    SELECT iq.qty_in_warehouse,
           CASE WHEN iq.qty_in_warehouse IS NULL OR iq.qty_in_warehouse <= 0 THEN 'non_positive'
                WHEN NOT EXISTS (SELECT 1 FROM catalog_product c WHERE c.stock_product_id = iq.product_id)
                     THEN 'no_catalog'
                WHEN NOT EXISTS (SELECT 1 FROM warehouse_site w WHERE w.warehouse_id = iq.warehouse_id)
                     THEN 'no_warehouse'
                ELSE 'kept' END AS reason
    FROM inventory_quantity iq
    WHERE iq.product_id IN (SELECT product_id FROM hazmat_classification)
) t
GROUP BY reason
