-- The catalogue rebuilt from scratch after each week, against the week before.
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
), dated AS (
    SELECT *, CAST(date_trunc('week', received_at) AS DATE) AS week_start FROM judged
), valid AS (
    SELECT * FROM dated WHERE verdict = 'accepted'
), weeks AS (
    SELECT week_start,
        count(*) FILTER (verdict = 'accepted') AS n_valid,
        count(*) FILTER (verdict <> 'accepted') AS n_invalid
    FROM dated
    GROUP BY week_start
), stale AS (
    SELECT * FROM valid AS late
    WHERE EXISTS (
        SELECT 1 FROM valid
        WHERE show_id = late.show_id AND week_start < late.week_start
            AND (changed_at, change_id) > (late.changed_at, late.change_id)
    )
), timeline AS (
    SELECT show_id, week_start AS loaded_in, changed_at, change_id, change_kind FROM valid
    UNION ALL
    SELECT show_id, DATE '-infinity', TIMESTAMP '-infinity', 0, 'upsert' FROM titles_published
), presence AS (
    SELECT week_start, show_id,
        last(change_kind ORDER BY changed_at, change_id) = 'upsert' AS is_present,
        last(change_kind ORDER BY changed_at, change_id) FILTER (loaded_in < week_start)
            IS NOT DISTINCT FROM 'upsert' AS was_present
    FROM weeks JOIN timeline ON loaded_in <= week_start
    GROUP BY week_start, show_id
)
SELECT
    week_start,
    n_valid,
    n_invalid,
    (SELECT count(*) FROM stale WHERE stale.week_start = weeks.week_start) AS n_stale,
    count(*) FILTER (is_present AND NOT was_present) AS n_inserted,
    count(*) FILTER (was_present AND NOT is_present) AS n_deleted,
    count(*) FILTER (is_present) AS rows_after
FROM weeks LEFT JOIN presence USING (week_start)
GROUP BY week_start, n_valid, n_invalid
