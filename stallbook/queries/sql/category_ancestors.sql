-- uses: current_tree
WITH RECURSIVE ways AS (
    SELECT marketplace, category_id, [category_id] AS way, preceding_category_id AS parent
    FROM current_tree
    UNION ALL
    SELECT w.marketplace, w.category_id, way || [t.category_id], t.preceding_category_id
    FROM ways w JOIN current_tree t ON t.marketplace = w.marketplace AND t.category_id = w.parent
    WHERE NOT list_contains(way, t.category_id)
)
SELECT marketplace, category_id, way[-1] AS ancestor_id, (len(way) - 1)::INT AS distance,
    parent IS NULL AS is_root
FROM ways
