-- Distinct product x class x supplier rows with status, status reason, country and supplier master fields.
SELECT DISTINCT p.sku, p.product_name, p.country_id, co.label AS country_name, st.label AS status_name,
       COALESCE(sr.label, dr.label) AS status_reason, sp.supplier_id, sm.supplier_name, sp.is_active,
       sm.drop_ship, sm.supplier_id AS master_supplier_id, sm.parent_supplier_id,
       cl.label AS class_ref, cl.code_id AS class_id, p.bclg_id, sm.general_location
FROM (SELECT *, unnest(class_ids) AS class_id FROM catalog_product) p
JOIN (SELECT code_id, label FROM code_lookup WHERE code_type = 'class') cl ON cl.code_id = p.class_id
JOIN (SELECT code_id, label FROM code_lookup WHERE code_type = 'product_status') st ON st.code_id = p.status_id
LEFT JOIN (SELECT code_id, label FROM code_lookup WHERE code_type = 'sell_reason') sr ON sr.code_id = p.sell_reason_id
LEFT JOIN (SELECT code_id, label FROM code_lookup WHERE code_type = 'discontinued_reason') dr
  ON dr.code_id = p.discontinued_reason_id
LEFT JOIN (SELECT code_id, label FROM code_lookup WHERE code_type = 'country') co ON co.code_id = p.country_id
LEFT JOIN supplier_part sp ON sp.sku = p.sku
LEFT JOIN supplier_master sm ON sm.supplier_id = sp.supplier_id
