-- The hundredth of each type and decade with the least digests.
WITH ranked AS (
    SELECT show_id, title, show_type,
        CAST(floor(release_year / 10) * 10 AS BIGINT) AS decade,
        count(*) OVER (PARTITION BY show_type, decade) AS stratum_size,
        row_number() OVER (PARTITION BY show_type, decade ORDER BY sha256(show_id)) AS place
    FROM titles_published
)
SELECT * EXCLUDE (place), stratum_size / ceil(stratum_size / 100) AS weight
FROM ranked
WHERE place <= ceil(stratum_size / 100)
