-- The dimension rows of `sales`.
WITH chosen AS ({chosen_of_sales})
FROM ({product_dim_of_chosen})
