-- The ids in which the curated delivery and the warehouse table differ.
WITH complete AS (
    SELECT * FROM titles_raw WHERE COLUMNS(*) IS NOT NULL
), cleaned AS (
    SELECT * EXCLUDE (rating) REPLACE (
        trim(title, ' ') AS title,
        TRY_CAST(regexp_extract(release_year, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INT)
            AS release_year
    )
    FROM complete
), curated AS (
    SELECT * FROM cleaned
    QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY cleaned) = 1
)
SELECT
    show_id,
    CASE
        WHEN stored.title IS NULL THEN 'added'
        WHEN curated.title IS NULL THEN 'removed'
        ELSE 'changed'
    END AS difference,
    CASE WHEN difference = 'changed' THEN concat_ws(',',
        if(stored.show_type IS DISTINCT FROM curated.show_type, 'show_type', NULL),
        if(stored.title IS DISTINCT FROM curated.title, 'title', NULL),
        if(stored.director IS DISTINCT FROM curated.director, 'director', NULL),
        if(stored.cast_list IS DISTINCT FROM curated.cast_list, 'cast_list', NULL),
        if(stored.country IS DISTINCT FROM curated.country, 'country', NULL),
        if(stored.date_added IS DISTINCT FROM curated.date_added, 'date_added', NULL),
        if(stored.release_year IS DISTINCT FROM curated.release_year, 'release_year', NULL),
        if(stored.duration IS DISTINCT FROM curated.duration, 'duration', NULL),
        if(stored.listed_in IS DISTINCT FROM curated.listed_in, 'listed_in', NULL),
        if(stored.description IS DISTINCT FROM curated.description, 'description', NULL)
    ) END AS changed_columns,
    stored.title AS old_title,
    curated.title AS new_title
FROM titles_published AS stored FULL JOIN curated USING (show_id)
WHERE changed_columns IS DISTINCT FROM ''
