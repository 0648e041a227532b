-- The ten most credited actors of each country.
WITH listed AS (
    SELECT *,
        list_distinct([trim(e, ' ') FOR e IN split(country, ',') IF trim(e, ' ') <> ''])
            AS countries,
        list_distinct([trim(e, ' ') FOR e IN split(cast_list, ',') IF trim(e, ' ') <> ''])
            AS actors
    FROM titles_published
), made AS (
    SELECT c.country, actors, count(*) OVER (PARTITION BY c.country) AS country_titles
    FROM listed, unnest(countries) AS c(country)
)
SELECT
    country,
    CAST(row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, actor) AS INT) AS place,
    actor,
    count(*) AS n_titles,
    count(*) / country_titles AS country_share
FROM made, unnest(actors) AS a(actor)
GROUP BY country, actor, country_titles
QUALIFY place <= 10
