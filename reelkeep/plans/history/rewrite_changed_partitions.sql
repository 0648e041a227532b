-- What happens to each year's partition.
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
), sides AS (
    SELECT *, 1 AS n_before, 0 AS n_after FROM titles_published
    UNION ALL
    SELECT *, 0, 1 FROM curated
), matched AS (
    SELECT * EXCLUDE (n_before, n_after), sum(n_before) AS n_before, sum(n_after) AS n_after
    FROM sides
    GROUP BY ALL
)
SELECT
    release_year,
    CASE
        WHEN sum(n_before) = 0 THEN 'created'
        WHEN sum(n_after) = 0 THEN 'dropped'
        WHEN bool_and(n_before = n_after) THEN 'kept'
        ELSE 'rewritten'
    END AS partition_action,
    CAST(sum(n_before) AS BIGINT) AS rows_before,
    CAST(sum(n_after) AS BIGINT) AS rows_after
FROM matched
GROUP BY release_year
