-- Every subset of every title's genres, counted.
WITH RECURSIVE listed AS (
    SELECT *,
        list_distinct([trim(e, ' ') FOR e IN split(listed_in, ',') IF trim(e, ' ') <> ''])
            AS genres
    FROM titles_published
), catalogue AS (
    SELECT count(*) AS n FROM titles_published
), tags AS (
    SELECT show_id, genre, count(*) OVER (PARTITION BY genre) / n AS own_support
    FROM catalogue, listed, unnest(genres) AS entries(genre)
), subsets AS (
    SELECT show_id, [genre] AS members, own_support AS expected FROM tags
    UNION ALL
    SELECT show_id, list_append(members, genre), expected * own_support
    FROM subsets JOIN tags USING (show_id)
    WHERE genre > members[-1]
)
SELECT
    array_to_string(members, ',') AS genres,
    CAST(len(members) AS INT) AS set_size,
    count(*) AS n_titles,
    count(*) / n AS support,
    count(*) / n / max(expected) AS lift
FROM subsets, catalogue
GROUP BY members, n
HAVING len(members) > 1 AND count(*) > 1 AND count(*) * 500 >= n
