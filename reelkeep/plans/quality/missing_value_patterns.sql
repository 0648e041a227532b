-- Rows, ids and lost ids per combination of null columns.
WITH marked AS (
    SELECT show_id, concat_ws(',',
        if(show_id IS NULL, 'show_id', NULL),
        if(show_type IS NULL, 'show_type', NULL),
        if(title IS NULL, 'title', NULL),
        if(director IS NULL, 'director', NULL),
        if(cast_list IS NULL, 'cast_list', NULL),
        if(country IS NULL, 'country', NULL),
        if(date_added IS NULL, 'date_added', NULL),
        if(release_year IS NULL, 'release_year', NULL),
        if(rating IS NULL, 'rating', NULL),
        if(duration IS NULL, 'duration', NULL),
        if(listed_in IS NULL, 'listed_in', NULL),
        if(description IS NULL, 'description', NULL)
    ) AS null_columns
    FROM titles_raw
)
SELECT
    null_columns,
    count(*) AS n_rows,
    count(*) / (SELECT count(*) FROM titles_raw) AS row_share,
    count(DISTINCT show_id) AS n_ids,
    count(DISTINCT show_id) FILTER (
        show_id NOT IN (SELECT show_id FROM marked WHERE null_columns = '')
    ) AS n_ids_lost
FROM marked
GROUP BY null_columns
