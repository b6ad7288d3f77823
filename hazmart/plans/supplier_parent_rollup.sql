-- Each supplier's top parent, by walking parent links one at a time.
WITH RECURSIVE n AS (
    SELECT COUNT(*) AS total FROM supplier_master
), walk AS (
    SELECT supplier_id AS start_id, supplier_id AS cur_id, 0 AS hops FROM supplier_master
    UNION ALL
    SELECT w.start_id, p.supplier_id, w.hops + 1
    FROM walk w
    JOIN supplier_master c ON c.supplier_id = w.cur_id
    JOIN supplier_master p ON p.supplier_id = c.parent_supplier_id
    WHERE w.hops < 2 * (SELECT total FROM n)
), last AS (
    SELECT start_id, MAX(hops) AS hops FROM walk GROUP BY start_id
)
SELECT l.start_id AS supplier_id,
       CASE WHEN l.hops < (SELECT total FROM n)
            THEN (SELECT w.cur_id FROM walk w WHERE w.start_id = l.start_id AND w.hops = l.hops)
            ELSE (SELECT MIN(w.cur_id) FROM walk w WHERE w.start_id = l.start_id AND w.hops >= (SELECT total FROM n))
       END AS top_supplier_id,
       CASE WHEN l.hops < (SELECT total FROM n) THEN CAST(l.hops AS INTEGER) END AS depth
FROM last l
