-- Orders per outcome of converting the store order number to a 64-bit integer.
SELECT CASE WHEN store_order_number IS NULL THEN 'null'
            WHEN regexp_full_match(trim(store_order_number), '[+-]?[0-9]+')
                 AND TRY_CAST(trim(store_order_number) AS BIGINT) IS NOT NULL THEN 'parsed'
            ELSE 'unparsed' END AS outcome,
       COUNT(*) AS orders
FROM warehouse_order
GROUP BY 1
