-- What becomes of each year text.
WITH texts AS (
    SELECT release_year AS raw_year, count(*) AS n_rows,
        TRY_CAST(regexp_extract(release_year, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INT) AS year
    FROM titles_raw
    GROUP BY release_year
)
SELECT
    raw_year,
    year AS release_year,
    CASE
        WHEN raw_year IS NULL THEN 'missing'
        WHEN raw_year NOT SIMILAR TO '\s*[+-]?\d+(\.\d*)?\s*' THEN 'malformed'
        WHEN year IS NULL THEN 'overflow'
        WHEN CAST(year AS VARCHAR) = raw_year THEN 'exact'
        ELSE 'coerced'
    END AS outcome,
    n_rows
FROM texts
