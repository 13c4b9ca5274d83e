-- The fact rows of `sales`, which is unique on the weekly key.
SELECT DISTINCT * REPLACE (coalesce(left(seller_id, 100), '') AS seller_id)
FROM ({listed_shares_of_sales})
