-- What erasing the withdrawn ids takes from each table.
WITH withdrawn AS (
    SELECT show_id FROM title_changes
    WHERE show_id IS NOT NULL AND (change_kind = 'delete' OR change_kind = 'upsert' AND (
        show_type || title || director || cast_list || country || date_added || release_year
        || rating || duration || listed_in || description) IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND change_kind = 'delete'
), stored AS (
    SELECT 'titles_raw' AS table_name, show_id, false AS exempt FROM titles_raw
    UNION ALL SELECT 'title_snapshots', show_id, false FROM title_snapshots
    UNION ALL SELECT 'titles_published', show_id, false FROM titles_published
    UNION ALL SELECT 'title_changes', show_id, change_kind = 'delete' FROM title_changes
), judged AS (
    SELECT *, coalesce(show_id IN (FROM withdrawn), false) AND NOT exempt AS removed FROM stored
)
SELECT table_name,
       count(removed) AS rows_before,
       count(*) FILTER (removed) AS rows_removed,
       count(*) FILTER (NOT removed) AS rows_after,
       count(DISTINCT show_id) FILTER (removed) AS ids_affected
FROM (VALUES ('titles_raw'), ('title_snapshots'), ('titles_published'), ('title_changes'))
    AS tables (table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
