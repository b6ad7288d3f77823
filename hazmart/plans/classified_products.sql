-- Distinct product ids that have at least one hazard declaration.
SELECT product_id FROM hazmat_classification GROUP BY product_id
