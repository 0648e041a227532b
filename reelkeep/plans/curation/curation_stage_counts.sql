-- Rows before and after each stage of the curation.
WITH complete AS (
    SELECT * FROM titles_raw WHERE COLUMNS(*) IS NOT NULL
)
SELECT
    (SELECT count(*) FROM titles_raw) AS rows_read,
    count(*) AS rows_clean,
    count(DISTINCT show_id) AS rows_kept,
    (SELECT count(*) FROM titles_raw) - count(*) AS rows_incomplete,
    count(*) - count(DISTINCT show_id) AS duplicates_removed
FROM complete
