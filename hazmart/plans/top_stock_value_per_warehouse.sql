-- needs: quantity_on_hand
-- The ten most valuable hazardous products in each warehouse, ties kept.
WITH v AS (
    SELECT warehouse_id, product_id, CAST(SUM(gross_value) AS DECIMAL(38, 2)) AS stock_value
    FROM quantity_on_hand
    GROUP BY warehouse_id, product_id
    HAVING SUM(gross_value) IS NOT NULL
), r AS (
    SELECT warehouse_id, product_id, stock_value,
           CAST(RANK() OVER (PARTITION BY warehouse_id ORDER BY stock_value DESC) AS INTEGER) AS value_rank
    FROM v
)
SELECT * FROM r WHERE value_rank <= 10
