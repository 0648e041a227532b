-- The fields in which each upsert differs from the upsert right before it.
WITH changes AS (
    SELECT DISTINCT change_id, show_id, change_kind, changed_at, [
        show_type, title, director, cast_list, country, date_added, release_year, rating,
        duration, listed_in, description
    ] AS fields
    FROM title_changes
    WHERE show_id IS NOT NULL AND change_kind IN ('upsert', 'delete')
), edits AS (
    SELECT *, lag(fields) OVER timeline AS earlier_fields
    FROM changes
    WINDOW timeline AS (PARTITION BY show_id ORDER BY changed_at, change_id)
    QUALIFY change_kind = 'upsert' AND lag(change_kind) OVER timeline = 'upsert'
), compared AS (
    SELECT
        change_id,
        unnest([
            'show_type', 'title', 'director', 'cast_list', 'country', 'date_added',
            'release_year', 'rating', 'duration', 'listed_in', 'description'
        ]) AS field_name,
        show_id,
        changed_at,
        unnest(earlier_fields) AS old_value,
        unnest(fields) AS new_value
    FROM edits
)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value
