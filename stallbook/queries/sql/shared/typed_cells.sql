-- Each cell's lenient value, spelt so that a plain cast reads it, and the warning that it earns.
-- uses: text_cells
WITH number_types(names, places, high) AS (
    VALUES (['year', 'is_available', 'category_tree_level', 'subcategory_count', 'active'],
            0, 2147483647::DECIMAL(38, 2)),
        (['root_category_id', 'category_rank', 'subcategory_rank', 'review_count', 'category_id',
          'preceding_category_id'], 0, 9223372036854775807),
        (['price'], 2, 99999999.99),
        (['ratings'], 1, 99.9),
        (['revenue', 'revenue_1p', 'revenue_3p', 'sales', 'sales_1p', 'sales_3p'],
         2, 999999999999999999.99)
), read AS (
    SELECT c.*, places, high, -high - if(places = 0, 1, 0) AS low,
        column_name IN ('start_date', 'end_date', 'updated_at', 'first_date_available') AS is_time,
        CASE WHEN column_name = 'marketplace' THEN 5 WHEN column_name = 'week' THEN 3
             WHEN column_name = 'asin' THEN 40 WHEN column_name = 'seller_types' THEN 100
             WHEN table_name LIKE 'category%' THEN 768 ELSE 1000 END AS width,
        regexp_extract(text, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS prefix,
        CASE WHEN prefix = '' OR abs(try_cast(prefix AS DOUBLE)) < 1e-17 THEN 0
             WHEN abs(try_cast(prefix AS DOUBLE)) > 1e19
                 THEN if(prefix LIKE '-%', '-1e19', '1e19')::DECIMAL(38, 17)
             ELSE try_cast(prefix AS DECIMAL(38, 17)) END AS exact,
        CASE places WHEN 0 THEN round(exact, 0)::DECIMAL(38, 2)
                    WHEN 1 THEN round(exact, 1)::DECIMAL(38, 2)
                    WHEN 2 THEN round(exact, 2)::DECIMAL(38, 2) END AS rounded,
        CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2})?')
                  AND text NOT LIKE '0000%' THEN try_cast(text AS TIMESTAMP) END AS moment
    FROM text_cells c
    LEFT JOIN (SELECT unnest(names) AS column_name, places, high FROM number_types)
        USING (column_name)
)
SELECT table_name, path, record_no, binding, column_name, in_key,
    CASE WHEN column_name = 'first_date_available' THEN moment::TEXT
         WHEN is_time THEN moment::DATE::TEXT
         WHEN text IS NULL THEN CASE WHEN in_key THEN if(places IS NULL, '', '0.00') END
         WHEN column_name = 'active' THEN (lower(text) = 'true' OR rounded != 0)::TEXT
         WHEN places IS NULL THEN left(text, width)
         ELSE least(greatest(rounded, low), high)::TEXT END AS value,
    CASE WHEN text IS NULL THEN CASE WHEN in_key AND NOT is_time THEN 'defaulted' END
         WHEN is_time THEN CASE WHEN moment IS NULL THEN 'bad_date' END
         WHEN places IS NULL THEN CASE WHEN length(text) > width THEN 'truncated' END
         WHEN prefix = '' THEN 'no_number'
         WHEN prefix != ltrim(text, ' ') THEN 'trailing_text'
         WHEN rounded NOT BETWEEN low AND high THEN 'clamped'
         WHEN rounded::DECIMAL(38, 17) != exact
              OR exact = 0 AND regexp_matches(prefix, '^[^eE]*[1-9]') THEN 'rounded' END AS warning
FROM read
