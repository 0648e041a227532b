-- The fullest copy of each title, with shifted durations moved back.
WITH repaired AS (
    SELECT * REPLACE (
        coalesce(duration, if(rating SIMILAR TO '[0-9]+ (min|Seasons?)', rating, NULL)) AS duration
    )
    FROM titles_raw
    WHERE show_id IS NOT NULL AND show_type IS NOT NULL AND title IS NOT NULL
), cleaned AS (
    SELECT * EXCLUDE (rating) REPLACE (
        trim(title, ' ') AS title,
        TRY_CAST(regexp_extract(release_year, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INT)
            AS release_year
    )
    FROM repaired
)
SELECT *, CAST(11 - list_count([
    show_id, show_type, title, director, cast_list, country, date_added,
    CAST(release_year AS VARCHAR), duration, listed_in, description
]) AS INT) AS n_missing
FROM cleaned
QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY n_missing, cleaned) = 1
