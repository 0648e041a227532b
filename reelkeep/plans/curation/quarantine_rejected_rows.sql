-- Every raw row but each show_id's survivor, with the reason.
WITH marked AS (
    SELECT *, concat_ws(',',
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
SELECT * EXCLUDE (null_columns),
    if(null_columns = '', 'duplicate', 'incomplete') AS reason,
    null_columns
FROM marked
QUALIFY null_columns <> '' OR row_number() OVER (
    PARTITION BY show_id, null_columns
    ORDER BY show_type, trim(title, ' '), director, cast_list, country, date_added,
        TRY_CAST(regexp_extract(release_year, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INT),
        duration, listed_in, description, marked
) > 1
