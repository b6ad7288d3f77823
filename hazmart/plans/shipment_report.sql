-- needs: shipping_details, inventory_by_location
-- Each shipped line with the running facts a reader looks up: the order's total and what is known of the product's stock.
WITH stocked AS (
    SELECT product_id, sku, class_ref, product_name, class_id, haz_goods, un_number, battery_included, hazard_class,
           packing_group, haz_weight, lithium_battery
    FROM inventory_by_location GROUP BY ALL
), shipped AS (
    SELECT CASE WHEN regexp_full_match(trim(store_order_number), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(store_order_number) AS BIGINT) END AS store_order_number_int,
           *, order_number AS total_order_number,
           CAST(sum(tran_qty) OVER (PARTITION BY order_number) AS BIGINT) AS total_hazmat_qty
    FROM shipping_details
)
SELECT shipped.*, stocked.* FROM shipped LEFT JOIN stocked ON stocked.product_id = shipped.item_number
