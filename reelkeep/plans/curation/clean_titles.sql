-- Every complete row, cleaned, with its lower-cased title.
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
SELECT *, lower(title) AS title_key FROM cleaned
