-- Ids, and ids without a complete row, per type and genre.
WITH complete AS (
    SELECT * FROM titles_raw WHERE COLUMNS(*) IS NOT NULL
), listed AS (
    SELECT show_id, show_type,
        list_distinct([trim(e, ' ') FOR e IN split(listed_in, ',') IF trim(e, ' ') <> '']) AS genres
    FROM titles_raw
    WHERE show_id IS NOT NULL
), memberships AS (
    SELECT DISTINCT show_id, show_type, unnest(if(len(genres) > 0, genres, [NULL])) AS genre
    FROM listed
), counts AS (
    SELECT show_type, genre, count(*) AS n_titles,
        count(*) FILTER (show_id NOT IN (SELECT show_id FROM complete)) AS n_lost
    FROM memberships
    GROUP BY show_type, genre
)
SELECT *, n_lost / n_titles AS loss_share FROM counts
