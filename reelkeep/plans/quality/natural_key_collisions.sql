-- Titles, years and types that complete rows carry under several ids.
WITH complete AS (
    SELECT * FROM titles_raw WHERE COLUMNS(*) IS NOT NULL
), cleaned AS (
    SELECT * EXCLUDE (rating) REPLACE (
        trim(title, ' ') AS title,
        TRY_CAST(regexp_extract(release_year, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INT)
            AS release_year
    )
    FROM complete
)
SELECT
    lower(title) AS title_key,
    release_year,
    show_type,
    count(DISTINCT show_id) AS n_ids,
    count(*) AS n_rows,
    min(show_id) AS first_id,
    max(show_id) AS last_id
FROM cleaned
GROUP BY ALL
HAVING count(DISTINCT show_id) > 1
