-- The commonest value of each field of each title.
WITH votes AS (
    SELECT show_id, field, trim(text, ' ') AS choice, count(*) AS n
    FROM (UNPIVOT titles_raw ON COLUMNS(* EXCLUDE (show_id)) INTO NAME field VALUE text)
    WHERE trim(text, ' ') <> ''
    GROUP BY ALL
), winners AS (
    SELECT show_id, field, first(choice ORDER BY n DESC, choice) AS winner, count(*) AS n_choices
    FROM votes
    GROUP BY ALL
), ids AS (
    SELECT show_id, count(*) AS n_rows FROM titles_raw WHERE show_id IS NOT NULL GROUP BY ALL
)
SELECT
    show_id,
    max(winner) FILTER (field = 'show_type') AS show_type,
    max(winner) FILTER (field = 'title') AS title,
    max(winner) FILTER (field = 'director') AS director,
    max(winner) FILTER (field = 'cast_list') AS cast_list,
    max(winner) FILTER (field = 'country') AS country,
    max(winner) FILTER (field = 'date_added') AS date_added,
    max(winner) FILTER (field = 'release_year') AS release_year,
    max(winner) FILTER (field = 'rating') AS rating,
    max(winner) FILTER (field = 'duration') AS duration,
    max(winner) FILTER (field = 'listed_in') AS listed_in,
    max(winner) FILTER (field = 'description') AS description,
    n_rows,
    CAST(count(*) FILTER (n_choices > 1) AS INT) AS n_disputed
FROM ids LEFT JOIN winners USING (show_id)
GROUP BY show_id, n_rows
