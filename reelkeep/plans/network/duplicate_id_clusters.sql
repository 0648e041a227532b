-- Every id that each id can reach through shared titles, years and types.
WITH RECURSIVE keyed AS (
    SELECT *, nullif(lower(trim(title, ' ')), '') AS title_key,
        TRY_CAST(regexp_extract(release_year, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INT) AS year
    FROM titles_raw
    WHERE show_id <> ''
), works AS (
    SELECT DISTINCT show_id, title_key, year, show_type FROM keyed
), links AS (
    SELECT a.show_id AS reached, b.show_id AS neighbour
    FROM works AS a JOIN works AS b USING (title_key, year, show_type)
), reach AS (
    SELECT show_id, show_id AS reached FROM works
    UNION
    SELECT show_id, neighbour FROM reach JOIN links USING (reached)
)
SELECT show_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY show_id
