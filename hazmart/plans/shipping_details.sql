-- needs: pick_lines
-- The pick lines of products that have a hazard declaration.
FROM pick_lines SELECT *, item_number AS hazmat_product_id
WHERE EXISTS (FROM hazmat_classification declared WHERE declared.product_id = pick_lines.item_number)
