-- Each source's top-level ZIP and CSV files, and the newest of each kind.
WITH checked AS (
    SELECT *, '*' || suffix AS file_pattern,
        ends_with(file_name, suffix) AND NOT contains(file_name, '/') AS matches
    FROM inbox_files, (VALUES ('.zip'), ('.csv')) AS kinds(suffix)
)
SELECT
    source_name,
    file_pattern,
    count(*) FILTER (matches) AS n_files,
    CAST(sum(if(matches, octet_length(file_bytes), 0)) AS BIGINT) AS total_bytes,
    last(file_name ORDER BY modified_at, file_name) FILTER (matches) AS newest_name,
    max(modified_at) FILTER (matches) AS newest_at
FROM checked
GROUP BY ALL
