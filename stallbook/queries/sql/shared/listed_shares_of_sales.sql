-- The rows of `sales`, once per listed seller and with divided measures.
-- DuckDB divides decimals as doubles, so the shares are worked out in whole cents.
WITH divided AS (
    SELECT *, string_split(seller_id_mode, '|') AS listed, len(listed) AS n,
        [(m::DECIMAL(30, 2) * 100)::HUGEINT
         FOR m IN [revenue, revenue_1p, revenue_3p, sales, sales_1p, sales_3p]] AS cents,
        [((sign(c) * ((2 * abs(c) + n) // (2 * n)))::DECIMAL(30, 0) * 0.01)::DECIMAL(20, 2)
         FOR c IN cents] AS shares
    FROM sales
)
SELECT marketplace, root_category_id, year, week, start_date, end_date, asin,
    unnest(coalesce(if(n > 1 AND listed[-1] = '', listed[:-2], listed), [NULL])) AS seller_id,
    is_available, category_rank, subcategory_rank, price, review_count, ratings,
    shares[1] AS revenue, shares[2] AS revenue_1p, shares[3] AS revenue_3p,
    shares[4] AS sales, shares[5] AS sales_1p, shares[6] AS sales_3p,
    d.revenue AS revenue_org, d.revenue_1p AS revenue_1p_org, d.revenue_3p AS revenue_3p_org,
    d.sales AS sales_org, d.sales_1p AS sales_1p_org, d.sales_3p AS sales_3p_org,
    created_datetime, modified_datetime
FROM divided d
