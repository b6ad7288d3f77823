-- needs: shipping_details
-- Lines first, from picks counted once per order number, then one paper per order number.
WITH lines AS (
  SELECT order_number, item_number, sum(tran_qty) AS qty
  FROM (SELECT DISTINCT order_number, tran_log_id, item_number, tran_qty FROM shipping_details) GROUP BY ALL),
declared AS (
  SELECT product_id, max(un_number) AS un_number, max(hazard_class) AS hazard_class, max(packing_group) AS packing_group, max(haz_weight) AS haz_weight
  FROM hazmat_classification GROUP BY product_id),
papers AS (
  SELECT order_number, list({'item_number': item_number, 'un_number': un_number, 'hazard_class': hazard_class, 'packing_group': packing_group,
                             'haz_weight': haz_weight, 'qty': CAST(qty AS BIGINT)} ORDER BY item_number) AS lines,
         CAST(count(*) FILTER (WHERE un_number IS NULL OR hazard_class IS NULL) AS INT) AS incomplete_lines
  FROM lines JOIN declared ON product_id = item_number GROUP BY order_number)
SELECT s.order_number, list_sort(list(DISTINCT s.order_id)) AS order_ids, min(s.started_at) AS first_picked_at, max(s.started_at) AS last_picked_at,
       any_value(p.lines) AS lines, any_value(p.incomplete_lines) AS incomplete_lines
FROM shipping_details s JOIN papers p USING (order_number)
GROUP BY s.order_number
