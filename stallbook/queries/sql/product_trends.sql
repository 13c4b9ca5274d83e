-- uses: product_weeks
SELECT marketplace, root_category_id, asin, w.start_date, w.sales, w.price, w.category_rank,
    max(w.sales - p.sales) FILTER (p.start_date = w.start_date - 7)::DECIMAL(38, 2) AS sales_change,
    max(w.price - p.price) FILTER (p.start_date = w.start_date - 7)::DECIMAL(38, 2) AS price_change,
    max(w.category_rank::HUGEINT - p.category_rank)
        FILTER (p.start_date = w.start_date - 7)::DECIMAL(20, 0) AS rank_change,
    max(w.review_count::HUGEINT - p.review_count)
        FILTER (p.start_date = w.start_date - 7)::DECIMAL(20, 0) AS review_change,
    sum(p.sales) AS trailing_sales, count(p.sales) AS trailing_weeks
FROM product_weeks w JOIN product_weeks p USING (marketplace, root_category_id, asin)
WHERE p.start_date BETWEEN w.start_date - 21 AND w.start_date
GROUP BY ALL
