-- uses: append_new_keys, accepted_sales, build_product_dim
WITH sales AS (
    FROM append_new_keys SEMI JOIN accepted_sales USING (marketplace, root_category_id, asin)
)
SELECT * EXCLUDE (run) REPLACE (arg_min(created_datetime, run) OVER key AS created_datetime)
FROM (SELECT *, 1 AS run FROM build_product_dim UNION ALL SELECT *, 2 FROM ({product_dim_of_sales}))
WINDOW key AS (PARTITION BY marketplace, root_category_id, asin, seller_id)
QUALIFY run = max(run) OVER key
