-- The works that each two partners share.
WITH listed AS (
    SELECT *, nullif(lower(trim(title, ' ')), '') AS title_key,
        TRY_CAST(regexp_extract(release_year, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INT) AS year
    FROM partner_titles
), works AS (
    SELECT DISTINCT partner, title_key, year, show_type
    FROM listed
    WHERE title_key IS NOT NULL AND year IS NOT NULL AND show_type IS NOT NULL
), sizes AS (
    SELECT partner, count(*) AS n FROM works GROUP BY partner
), pairs AS (
    SELECT a.partner AS partner_a, b.partner AS partner_b, a.n AS n_a, b.n AS n_b, (
        SELECT count(*)
        FROM works AS of_a JOIN works AS of_b USING (title_key, year, show_type)
        WHERE of_a.partner = a.partner AND of_b.partner = b.partner
    ) AS n_shared
    FROM sizes AS a JOIN sizes AS b ON a.partner < b.partner
)
SELECT *, n_shared / (n_a + n_b - n_shared) AS jaccard FROM pairs
