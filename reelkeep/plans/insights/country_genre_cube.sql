-- Distinct titles per country, genre and type, with all subtotals.
WITH listed AS (
    SELECT *,
        list_distinct([trim(e, ' ') FOR e IN split(country, ',') IF trim(e, ' ') <> ''])
            AS countries,
        list_distinct([trim(e, ' ') FOR e IN split(listed_in, ',') IF trim(e, ' ') <> ''])
            AS genres
    FROM titles_published
), cells AS (
    SELECT show_id, show_type, len(countries) > 1 AS is_coproduction, c.country, g.genre
    FROM listed,
        unnest(if(len(countries) > 0, countries, ['(none)'])) AS c(country),
        unnest(if(len(genres) > 0, genres, ['(none)'])) AS g(genre)
)
SELECT
    country,
    genre,
    show_type,
    count(DISTINCT show_id) AS n_titles,
    count(DISTINCT show_id) FILTER (is_coproduction) AS n_coproductions
FROM cells
GROUP BY CUBE (country, genre, show_type)
HAVING count(*) > 0
