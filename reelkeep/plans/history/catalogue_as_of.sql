-- The published titles overlaid with each title's deciding change, on two bases.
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
), accepted AS (
    SELECT * EXCLUDE (rating) REPLACE (
        trim(title, ' ') AS title,
        TRY_CAST(regexp_extract(release_year, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INT)
            AS release_year
    )
    FROM judged
    WHERE verdict = 'accepted'
), bases AS (
    SELECT unnest(['effective', 'known']) AS basis, TIMESTAMP '2025-10-26 11:00:00' AS moment
), deciding AS (
    SELECT * FROM accepted, bases
    WHERE changed_at <= moment AND (basis = 'effective' OR received_at <= moment)
    QUALIFY row_number() OVER (
        PARTITION BY basis, show_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
)
SELECT
    basis, show_id, show_type, title, director, cast_list, country, date_added, release_year,
    duration, listed_in, description, change_id
FROM deciding
WHERE change_kind = 'upsert'
UNION ALL
SELECT *, NULL
FROM (SELECT basis, titles_published.* FROM bases, titles_published)
ANTI JOIN deciding USING (basis, show_id)
