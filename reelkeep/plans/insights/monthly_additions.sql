-- Titles added per type and month, with running totals.
WITH dated AS (
    SELECT show_type, release_year, CAST(CASE
        WHEN trim(date_added, ' ') SIMILAR TO '\d{4}-\d\d-\d\d'
            THEN try_strptime(date_added, '%Y-%m-%d')
        WHEN trim(date_added, ' ') SIMILAR TO '[A-Za-z]+ \d\d?, \d{4}'
            THEN try_strptime(date_added, '%B %d, %Y')
    END AS DATE) AS added_on,
        date_trunc('month', added_on) AS month
    FROM titles_published
), months AS (
    SELECT show_type, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM dated
    GROUP BY show_type
)
SELECT
    show_type,
    CAST(month AS DATE) AS month_start,
    count(added_on) AS n_added,
    CAST(sum(count(added_on)) OVER so_far AS BIGINT) AS n_to_date,
    CAST(sum(count(added_on)) OVER (so_far ROWS 11 PRECEDING) AS BIGINT) AS n_last_12,
    avg(year(added_on) - release_year) AS mean_age_years
FROM months LEFT JOIN dated USING (show_type, month)
GROUP BY show_type, month
WINDOW so_far AS (PARTITION BY show_type ORDER BY month)
