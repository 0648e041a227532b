-- The curated delivery, and the published titles that it lacks.
WITH complete AS (
    SELECT * FROM titles_raw WHERE COLUMNS(*) IS NOT NULL
), cleaned AS (
    SELECT * EXCLUDE (rating) REPLACE (
        trim(title, ' ') AS title,
        TRY_CAST(regexp_extract(release_year, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INT)
            AS release_year
    )
    FROM complete
), curated AS (
    SELECT * FROM cleaned
    QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY cleaned) = 1
), same AS (
    SELECT * FROM curated INTERSECT SELECT * FROM titles_published
)
SELECT *, CASE
    WHEN show_id IN (SELECT show_id FROM same) THEN 'unchanged'
    WHEN show_id IN (SELECT show_id FROM titles_published) THEN 'updated'
    ELSE 'inserted'
END AS merge_action
FROM curated
UNION ALL
SELECT *, 'retained' FROM titles_published ANTI JOIN curated USING (show_id)
