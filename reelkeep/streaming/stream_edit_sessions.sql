-- Each title's changes, cut wherever more than half an hour passes.
WITH changes AS (
    SELECT DISTINCT change_id, show_id, change_kind, changed_at
    FROM title_changes
    WHERE show_id IS NOT NULL
), marked AS (
    SELECT *, changed_at > INTERVAL 30 MINUTE
        + lag(changed_at) OVER (PARTITION BY show_id ORDER BY changed_at) AS after_pause
    FROM changes
), numbered AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY show_id ORDER BY changed_at) AS session_no
    FROM marked
)
SELECT
    show_id,
    min(changed_at) AS first_at,
    max(changed_at) AS last_at,
    count(*) AS n_changes,
    count(*) FILTER (change_kind = 'delete') AS n_deletes
FROM numbered
GROUP BY show_id, session_no
