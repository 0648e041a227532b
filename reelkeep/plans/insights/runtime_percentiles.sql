-- Interpolated percentiles of film minutes per genre and decade.
WITH listed AS (
    SELECT *,
        list_distinct([trim(e, ' ') FOR e IN split(listed_in, ',') IF trim(e, ' ') <> ''])
            AS genres
    FROM titles_published
), films AS (
    SELECT unnest(genres) AS genre, CAST(floor(release_year / 10) * 10 AS BIGINT) AS decade,
        TRY_CAST(regexp_extract(duration, '^ *(\d{1,6}) min *$', 1) AS INT) AS minutes
    FROM listed
    WHERE show_type = 'Movie'
)
SELECT
    genre,
    decade,
    count(*) AS n_films,
    quantile_cont(minutes, 0.1) AS p10,
    quantile_cont(minutes, 0.5) AS p50,
    quantile_cont(minutes, 0.9) AS p90
FROM films
WHERE minutes IS NOT NULL
GROUP BY ALL
