-- The least complete, cleaned row of each show_id.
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
SELECT * FROM cleaned
QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY cleaned) = 1
