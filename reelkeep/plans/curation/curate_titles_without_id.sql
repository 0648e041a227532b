-- Each partner's first complete listing of each title, year and type.
WITH complete AS (
    SELECT * FROM partner_titles WHERE COLUMNS(*) IS NOT NULL
), cleaned AS (
    SELECT * EXCLUDE (rating) REPLACE (
        trim(title, ' ') AS title,
        TRY_CAST(regexp_extract(release_year, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INT)
            AS release_year
    )
    FROM complete
)
SELECT * FROM cleaned
QUALIFY row_number() OVER (
    PARTITION BY partner, lower(title), release_year, show_type ORDER BY listing_id
) = 1
