-- uses: build_weekly_fact
SELECT asin, (('0x' || left(md5(asin), 8))::BIGINT % 1024)::INT AS slice_no,
    count(*) AS fact_rows, sum(sales) AS sales
FROM build_weekly_fact GROUP BY asin
