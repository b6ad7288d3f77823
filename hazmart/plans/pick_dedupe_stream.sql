-- The transaction log with repeated deliveries removed: one row per distinct log row.
SELECT DISTINCT tran_log_id, started_at, logged_at, tran_type, warehouse_id, location_id, control_number,
       item_number, tran_qty, employee_id
FROM tran_log
