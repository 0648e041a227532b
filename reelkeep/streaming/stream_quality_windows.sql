-- The feed's counts per day-long window, with a new window every six hours.
WITH placed AS (
    SELECT *, show_id IS NOT NULL AND list_count([
        show_type, title, director, cast_list, country, date_added, release_year,
        rating, duration, listed_in, description
    ]) = 11 AS is_complete,
        time_bucket(INTERVAL 6 HOUR, changed_at) - to_hours(6 * steps_back) AS window_start
    FROM title_changes, range(4) AS steps(steps_back)
)
SELECT
    window_start,
    count(*) AS n_rows,
    count(DISTINCT change_id) AS n_changes,
    count(DISTINCT change_id) FILTER (change_kind = 'delete') AS n_deletes,
    count(DISTINCT change_id) FILTER (change_kind = 'upsert' AND NOT is_complete) AS n_incomplete,
    count(DISTINCT change_id) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS n_late
FROM placed
GROUP BY window_start
