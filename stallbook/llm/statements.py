"""Independent DuckDB reference SQL for parts of the query results, over a `documents` view."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

REPEATED_SUBSTRINGS_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS spelled, count(*) OVER ahead = 35 AS is_whole
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
judged AS (
    SELECT doc_id, word, place, is_whole AND count(*) OVER (PARTITION BY spelled) > 1 AS recurs
    FROM windows
),
kept AS (
    FROM judged
    QUALIFY NOT bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING)
),
joined AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM kept GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN joined USING (doc_id)
"""

# DuckDB has no CRC-32, so a `folds` view must provide the `held_out` flag for each `doc_id`.
UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_WORDS_SQL.format(_LOWERCASE_TEXT_SQL)}, '')) AS token
    FROM documents JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS total, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, total AS train_tokens,
    sum(log10((coalesce(seen, 0) + 0.5) / (total + 0.5 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
"""

BASE_PHRASES_SQL = rf"""
WITH docs AS (
    SELECT doc_id,
        regexp_extract_all(coalesce({_LOWERCASE_TEXT_SQL}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
phrases(phrase, label) AS (
    VALUES (['cc', 'by'], 'cc-by'), (['general', 'public', 'license'], 'gpl'),
        (['all', 'rights', 'reserved'], 'reserved')
),
places AS (
    SELECT doc_id, label,
        unnest([i FOR i IN range(len(words)) IF words[i + 1:i + len(phrase)] = phrase]) AS place
    FROM docs, phrases
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN places USING (doc_id)
GROUP BY ALL
"""
