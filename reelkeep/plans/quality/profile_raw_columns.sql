-- Counts, lengths and the commonest value of each raw column.
WITH names AS (
    SELECT unnest([
        'show_id', 'show_type', 'title', 'director', 'cast_list', 'country', 'date_added',
        'release_year', 'rating', 'duration', 'listed_in', 'description'
    ]) AS column_name
), cells AS (
    SELECT *, count(*) OVER (PARTITION BY column_name, text) AS n_alike
    FROM (UNPIVOT titles_raw ON COLUMNS(*) INTO NAME column_name VALUE text)
)
SELECT
    column_name,
    (SELECT count(*) FROM titles_raw) - count(text) AS n_null,
    count(*) FILTER (trim(text, ' ') = '') AS n_blank,
    count(*) FILTER (trim(text, ' ') <> '' AND (text LIKE ' %' OR text LIKE '% ')) AS n_padded,
    count(DISTINCT text) AS n_distinct,
    CAST(min(length(text)) AS INT) AS min_length,
    CAST(max(length(text)) AS INT) AS max_length,
    avg(length(text)) AS mean_length,
    first(text ORDER BY n_alike DESC, text) AS top_value,
    coalesce(max(n_alike), 0) AS top_count
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
