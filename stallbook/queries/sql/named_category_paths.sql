-- uses: chosen_product_rows, current_tree
WITH steps AS (
    SELECT marketplace, root_category_id, asin,
        coalesce(string_split(nullif(breadcrumb_path_category_ids, ''), '|'), [NULL]) AS tokens,
        unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM chosen_product_rows
)
SELECT s.marketplace, s.root_category_id, asin,
    string_agg(coalesce(category_name, token), ' > ' ORDER BY place) AS named_path,
    last(coalesce(category_name, token) ORDER BY place) AS leaf_name,
    count(token)::INT AS token_count, (count(token) - count(category_id))::INT AS unknown_count
FROM steps s LEFT JOIN current_tree t ON t.marketplace = s.marketplace AND category_id::TEXT = token
GROUP BY ALL
