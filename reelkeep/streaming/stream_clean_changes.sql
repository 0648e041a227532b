-- Each change once, with its verdict.
WITH judged AS (
    SELECT DISTINCT *, CASE
        WHEN show_id IS NULL THEN 'no_id'
        WHEN change_kind NOT IN ('upsert', 'delete') THEN 'bad_kind'
        WHEN change_kind = 'delete' OR list_count([
            show_type, title, director, cast_list, country, date_added, release_year,
            rating, duration, listed_in, description
        ]) = 11 THEN 'accepted'
        ELSE 'incomplete'
    END AS verdict
    FROM title_changes
), cleaned AS (
    SELECT * EXCLUDE (rating) REPLACE (
        trim(title, ' ') AS title,
        TRY_CAST(regexp_extract(release_year, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INT)
            AS release_year
    )
    FROM judged
)
SELECT
    change_id,
    show_id,
    change_kind,
    changed_at,
    verdict,
    if(verdict = 'accepted' AND change_kind = 'upsert', title, NULL) AS title,
    if(verdict = 'accepted' AND change_kind = 'upsert', release_year, NULL) AS release_year
FROM cleaned
