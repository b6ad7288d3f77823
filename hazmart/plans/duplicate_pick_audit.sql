-- Repeated delivery in the transaction log: repeated rows and repeated ids.
WITH d AS (SELECT COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM tran_log)),
     r AS (SELECT COUNT(*) AS repeated_ids FROM (SELECT tran_log_id FROM tran_log GROUP BY tran_log_id HAVING COUNT(*) > 1))
SELECT COUNT(*) AS total_rows, (SELECT distinct_rows FROM d) AS distinct_rows,
       COUNT(DISTINCT tran_log_id) AS distinct_ids, (SELECT repeated_ids FROM r) AS repeated_ids,
       COUNT(*) - (SELECT distinct_rows FROM d) AS repeated_rows
FROM tran_log
