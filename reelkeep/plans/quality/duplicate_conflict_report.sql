-- How the copies of each repeated show_id differ.
SELECT
    show_id,
    count(*) AS n_rows,
    count(DISTINCT titles_raw) AS n_versions,
    count(*) FILTER (list_count([
        show_type, title, director, cast_list, country, date_added, release_year,
        rating, duration, listed_in, description
    ]) = 11) AS n_complete,
    concat_ws(',',
        if(count(DISTINCT show_type) > 1, 'show_type', NULL),
        if(count(DISTINCT title) > 1, 'title', NULL),
        if(count(DISTINCT director) > 1, 'director', NULL),
        if(count(DISTINCT cast_list) > 1, 'cast_list', NULL),
        if(count(DISTINCT country) > 1, 'country', NULL),
        if(count(DISTINCT date_added) > 1, 'date_added', NULL),
        if(count(DISTINCT release_year) > 1, 'release_year', NULL),
        if(count(DISTINCT rating) > 1, 'rating', NULL),
        if(count(DISTINCT duration) > 1, 'duration', NULL),
        if(count(DISTINCT listed_in) > 1, 'listed_in', NULL),
        if(count(DISTINCT description) > 1, 'description', NULL)
    ) AS conflicting_columns,
    CASE
        WHEN n_versions = 1 THEN 'identical'
        WHEN conflicting_columns <> '' THEN 'conflicting'
        ELSE 'complementary'
    END AS verdict
FROM titles_raw
WHERE show_id IS NOT NULL
GROUP BY show_id
HAVING count(*) > 1
