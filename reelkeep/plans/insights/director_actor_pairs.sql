-- Directors and actors with at least two titles together.
WITH listed AS (
    SELECT *,
        list_distinct([trim(e, ' ') FOR e IN split(director, ',') IF trim(e, ' ') <> ''])
            AS directors,
        list_distinct([trim(e, ' ') FOR e IN split(cast_list, ',') IF trim(e, ' ') <> ''])
            AS actors
    FROM titles_published
), directed AS (
    SELECT d.director, actors, release_year, count(*) OVER (PARTITION BY d.director) AS n_directed
    FROM listed, unnest(directors) AS d(director)
)
SELECT
    director,
    actor,
    count(*) AS n_titles,
    min(release_year) AS first_year,
    max(release_year) AS last_year,
    count(*) / n_directed AS director_share
FROM directed, unnest(actors) AS a(actor)
WHERE director <> actor
GROUP BY director, actor, n_directed
HAVING count(*) > 1
