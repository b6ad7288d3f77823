-- needs: shipping_details
-- Each pick is compared with every declaration of its product; those made by its start are the known ones.
SELECT p.tran_log_id, p.item_number, p.started_at, min(d.declared_at) AS first_declared_at,
       max(d.hazard_class) FILTER (WHERE d.declared_at <= p.started_at) AS hazard_class_then,
       max(d.un_number) FILTER (WHERE d.declared_at <= p.started_at) AS un_number_then,
       max(d.hazard_class) AS hazard_class_now, max(d.un_number) AS un_number_now,
       CASE WHEN min(d.declared_at) > p.started_at THEN 'undeclared'
            WHEN hazard_class_then IS DISTINCT FROM hazard_class_now OR un_number_then IS DISTINCT FROM un_number_now THEN 'changed'
            ELSE 'same' END AS status
FROM (SELECT DISTINCT tran_log_id, item_number, started_at FROM shipping_details) p
JOIN hazmat_classification d ON d.product_id = p.item_number
GROUP BY p.tran_log_id, p.item_number, p.started_at
