WITH snapshots AS (
    FROM category_tree
    QUALIFY row_number() OVER (
        PARTITION BY marketplace, end_date, category_id ORDER BY year DESC, week DESC) = 1
), steps AS (
    SELECT marketplace, end_date AS later,
        lag(end_date) OVER (PARTITION BY marketplace ORDER BY end_date) AS earlier
    FROM (SELECT DISTINCT marketplace, end_date FROM category_tree)
    QUALIFY earlier IS NOT NULL
), sides AS (
    FROM steps JOIN snapshots USING (marketplace)
), compared AS (
    SELECT marketplace, later, category_id, earlier, unnest(CASE
        WHEN o.end_date IS NULL THEN [['added', NULL, n.category_name]]
        WHEN n.end_date IS NULL THEN [['removed', o.category_name, NULL]]
        ELSE [['renamed', o.category_name, n.category_name],
              ['moved', o.preceding_category_id::TEXT, n.preceding_category_id::TEXT],
              ['activity', o.active::TEXT, n.active::TEXT]] END) AS c
    FROM (FROM sides WHERE end_date = earlier) o
    FULL JOIN (FROM sides WHERE end_date = later) n USING (marketplace, later, earlier, category_id)
)
SELECT marketplace, later AS end_date, category_id, c[1] AS change_type,
    earlier AS previous_end_date, c[2] AS old_value, c[3] AS new_value
FROM compared WHERE c[1] IN ('added', 'removed') OR c[2] IS DISTINCT FROM c[3]
