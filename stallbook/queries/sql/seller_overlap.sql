-- uses: offers
WITH ranges AS (
    SELECT *, count(*) OVER (PARTITION BY marketplace, seller_id) AS products
    FROM (SELECT DISTINCT marketplace, asin, seller_id FROM offers)
)
SELECT marketplace, a.seller_id AS seller_a, b.seller_id AS seller_b, count(*) AS shared_products,
    a.products AS products_a, b.products AS products_b,
    count(*) / (a.products + b.products - count(*)) AS jaccard
FROM ranges a JOIN ranges b USING (marketplace, asin)
WHERE a.seller_id < b.seller_id
GROUP BY marketplace, a.seller_id, b.seller_id, a.products, b.products
