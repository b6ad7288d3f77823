-- The profile of every key at each time that it was declared, by comparing all its declarations; equal neighbours are merged.
WITH moments AS (SELECT DISTINCT product_id, sku, class_id, class_ref, product_name, declared_at FROM hazmat_classification),
profiles AS (
  SELECT m.*, {'haz_goods': max(d.haz_goods), 'un_number': max(d.un_number), 'battery_included': max(d.battery_included),
               'hazard_class': max(d.hazard_class), 'packing_group': max(d.packing_group), 'haz_weight': max(d.haz_weight),
               'lithium_battery': max(d.lithium_battery), 'battery_composition': max(d.battery_composition),
               'cell_weight': max(d.cell_weight), 'battery_shipment': max(d.battery_shipment)} AS profile
  FROM moments m JOIN hazmat_classification d
    ON d.product_id IS NOT DISTINCT FROM m.product_id AND d.sku IS NOT DISTINCT FROM m.sku AND d.class_id IS NOT DISTINCT FROM m.class_id
   AND d.class_ref IS NOT DISTINCT FROM m.class_ref AND d.product_name IS NOT DISTINCT FROM m.product_name AND d.declared_at <= m.declared_at
  GROUP BY ALL),
versions AS (
  SELECT * FROM profiles
  WINDOW w AS (PARTITION BY product_id, sku, class_id, class_ref, product_name ORDER BY declared_at)
  QUALIFY row_number() OVER w = 1 OR profile IS DISTINCT FROM lag(profile) OVER w)
SELECT product_id, sku, class_id, class_ref, product_name, declared_at AS valid_from,
       lead(declared_at) OVER (PARTITION BY product_id, sku, class_id, class_ref, product_name ORDER BY declared_at) AS valid_to,
       unnest(profile)
FROM versions
