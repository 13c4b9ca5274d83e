-- Every record of every feed file as a list of fields; record 0 is the header.
-- uses: feed_files
WITH split AS (
    SELECT path, regexp_extract_all(
        regexp_replace(content, '^\x{FEFF}', '') || chr(10),
        '((?:(?:"(?:[^"]|"")*"|[^",\n][^,\n]*)?,)*(?:"(?:[^"]|"")*"|[^",\n][^,\n]*?)??)\r?\n',
        1) AS lines
    FROM feed_files
), records AS (
    SELECT path, unnest(kept) AS record, generate_subscripts(kept, 1) - 1 AS record_no
    FROM (SELECT path, [line FOR line IN lines IF line != ''] AS kept FROM split)
)
SELECT path, record_no::BIGINT AS record_no,
    [if(regexp_full_match(f, '"(?:[^"]|"")*"'), replace(f[2:-2], '""', '"'), f)
     FOR f IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM records
