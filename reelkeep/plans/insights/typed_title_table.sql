-- The published titles with dates, numbers and lists.
WITH parted AS (
    SELECT *,
        [trim(e, ' ') FOR e IN split(director, ',') IF trim(e, ' ') <> ''] AS directors,
        [trim(e, ' ') FOR e IN split(cast_list, ',') IF trim(e, ' ') <> ''] AS actors,
        [trim(e, ' ') FOR e IN split(country, ',') IF trim(e, ' ') <> ''] AS countries,
        [trim(e, ' ') FOR e IN split(listed_in, ',') IF trim(e, ' ') <> ''] AS genres
    FROM titles_published
)
SELECT
    show_id,
    show_type,
    title,
    release_year,
    CAST(CASE
        WHEN trim(date_added, ' ') SIMILAR TO '\d{4}-\d\d-\d\d'
            THEN try_strptime(date_added, '%Y-%m-%d')
        WHEN trim(date_added, ' ') SIMILAR TO '[A-Za-z]+ \d\d?, \d{4}'
            THEN try_strptime(date_added, '%B %d, %Y')
    END AS DATE) AS added_on,
    TRY_CAST(regexp_extract(duration, '^ *(\d{1,6}) min *$', 1) AS INT) AS minutes,
    TRY_CAST(regexp_extract(duration, '^ *(\d{1,6}) Seasons? *$', 1) AS INT) AS seasons,
    [e FOR e, i IN directors IF list_position(directors, e) = i] AS directors,
    [e FOR e, i IN actors IF list_position(actors, e) = i] AS actors,
    [e FOR e, i IN countries IF list_position(countries, e) = i] AS countries,
    [e FOR e, i IN genres IF list_position(genres, e) = i] AS genres
FROM parted
