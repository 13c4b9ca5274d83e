-- uses: build_weekly_fact, build_product_dim
SELECT marketplace, root_category_id, year, week, start_date, end_date, asin, f.seller_id,
    price, revenue, sales, brand, name, category_path, category_id1,
    bool_or(f.seller_id = d.seller_id) AS seller_in_dimension
FROM build_weekly_fact f JOIN build_product_dim d USING (marketplace, root_category_id, asin)
GROUP BY ALL
