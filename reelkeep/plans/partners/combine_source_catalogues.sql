-- Each work of the catalogue or a partner, and who carries it.
WITH published AS (
    SELECT *, nullif(lower(trim(title, ' ')), '') AS title_key, release_year AS year
    FROM titles_published
), listed AS (
    SELECT *, nullif(lower(trim(title, ' ')), '') AS title_key,
        TRY_CAST(regexp_extract(release_year, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INT) AS year
    FROM partner_titles
), own AS (
    SELECT title_key, year, show_type, min(show_id) AS show_id, count(*) AS n_published,
        arg_min(title, show_id) AS own_title
    FROM published
    GROUP BY ALL
), carried AS (
    SELECT title_key, year, show_type, min(listing_id) AS listing_id, count(*) AS n_listings,
        count(DISTINCT partner) AS n_partners, arg_min(title, listing_id) AS listed_title
    FROM listed
    GROUP BY ALL
)
SELECT
    title_key,
    year AS release_year,
    show_type,
    trim(coalesce(own_title, listed_title), ' ') AS title,
    show_id,
    listing_id,
    coalesce(n_published, 0) AS n_published,
    coalesce(n_listings, 0) AS n_listings,
    coalesce(n_partners, 0) AS n_partners
FROM own FULL JOIN carried USING (title_key, year, show_type)
WHERE title_key IS NOT NULL AND year IS NOT NULL AND show_type IS NOT NULL
