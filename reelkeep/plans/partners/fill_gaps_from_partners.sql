-- Raw rows with gaps, filled from the earliest listing of the same work.
WITH delivered AS (
    SELECT *, nullif(lower(trim(title, ' ')), '') AS title_key,
        TRY_CAST(regexp_extract(release_year, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INT) AS year
    FROM titles_raw
), listed AS (
    SELECT *, nullif(lower(trim(title, ' ')), '') AS title_key,
        TRY_CAST(regexp_extract(release_year, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INT) AS year
    FROM partner_titles
), offers AS (
    SELECT title_key, year, show_type,
        first(director ORDER BY listing_id) FILTER (director IS NOT NULL) AS director,
        first(cast_list ORDER BY listing_id) FILTER (cast_list IS NOT NULL) AS cast_list,
        first(country ORDER BY listing_id) FILTER (country IS NOT NULL) AS country
    FROM listed
    GROUP BY title_key, year, show_type
)
SELECT
    show_id,
    title,
    coalesce(delivered.director, offers.director) AS director,
    coalesce(delivered.cast_list, offers.cast_list) AS cast_list,
    coalesce(delivered.country, offers.country) AS country,
    CAST(delivered.director IS NULL AND offers.director IS NOT NULL AS INT)
        + CAST(delivered.cast_list IS NULL AND offers.cast_list IS NOT NULL AS INT)
        + CAST(delivered.country IS NULL AND offers.country IS NOT NULL AS INT) AS n_filled
FROM delivered LEFT JOIN offers USING (title_key, year, show_type)
WHERE delivered.director IS NULL OR delivered.cast_list IS NULL OR delivered.country IS NULL
