-- Hazardous pick lines and quantity per warehouse and hour of pick start, each log id counted once.
SELECT warehouse_id, date_trunc('hour', started_at) AS window_start, COUNT(*) AS lines,
       CAST(SUM(tran_qty) AS BIGINT) AS qty
FROM (SELECT DISTINCT tran_log_id, started_at, warehouse_id, tran_qty
      FROM tran_log
      WHERE tran_type = '301' AND item_number IN (SELECT product_id FROM hazmat_classification)) t
GROUP BY warehouse_id, date_trunc('hour', started_at)
