-- The spot-check ids in the warehouse table and in the raw delivery.
SELECT
    request.show_id,
    published.show_id IS NOT NULL AS is_published,
    show_type,
    title,
    release_year,
    (SELECT count(*) FROM titles_raw WHERE titles_raw.show_id = request.show_id) AS raw_copies
FROM unnest(['s0', 's1', 's2', 's17', 's100', 's2000', 'S1']) AS request(show_id)
LEFT JOIN titles_published AS published ON published.show_id = request.show_id
