-- uses: append_new_keys
WITH sales AS (FROM append_new_keys)
FROM ({weekly_fact_of_sales})
