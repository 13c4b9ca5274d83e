-- The feeds' CSV files with what their paths say.
-- uses: feeds
SELECT *,
    string_split(path, '/')[-1] AS file_name,
    [s FOR s IN string_split(path[length(folder) + 1:], '/') IF contains(s, '=')] AS segments,
    [split_part(s, '=', 1) FOR s IN segments] AS path_keys,
    [split_part(s, '=', 2) FOR s IN segments] AS path_values,
    [c FOR c IN declared IF NOT list_contains(path_keys, c)] AS expected,
    len(declared) - len(expected) = len(segments)
        AND len([s FOR s IN segments IF s LIKE '%=%=%']) = 0 AS sound_path,
    sound_path AND len(segments) > 0 AS loadable
FROM landing_files JOIN feeds ON starts_with(path, folder)
WHERE ends_with(path, '.csv')
