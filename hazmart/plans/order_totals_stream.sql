-- Hazardous lines and quantity per live order over the whole log, each log id counted once.
SELECT control_number AS order_number, COUNT(*) AS lines, CAST(SUM(tran_qty) AS BIGINT) AS total_qty
FROM (SELECT DISTINCT tran_log_id, control_number, tran_qty
      FROM tran_log t
      WHERE tran_type = '301'
        AND item_number IN (SELECT product_id FROM hazmat_classification)
        AND EXISTS (SELECT 1 FROM warehouse_order o
                    WHERE o.order_number = t.control_number AND o.type_id IN (38, 414, 416, 419))) d
GROUP BY control_number
