-- Each delete with its title's first upsert in the week after.
WITH changes AS (
    SELECT DISTINCT change_id, show_id, change_kind, changed_at
    FROM title_changes
    WHERE show_id IS NOT NULL
)
SELECT
    gone.change_id AS delete_id,
    gone.show_id,
    gone.changed_at AS deleted_at,
    back.change_id AS return_id,
    back.changed_at AS returned_at
FROM changes AS gone
LEFT JOIN changes AS back
    ON back.show_id = gone.show_id AND back.change_kind = 'upsert'
    AND back.changed_at > gone.changed_at AND back.changed_at <= gone.changed_at + INTERVAL 168 HOUR
WHERE gone.change_kind = 'delete'
QUALIFY row_number() OVER (PARTITION BY gone.change_id ORDER BY back.changed_at, back.change_id) = 1
