-- All pairs of titles that share a person, kept if they share enough.
WITH people AS (
    SELECT DISTINCT show_id, trim(entry, ' ') AS person
    FROM titles_published, unnest(split(director || ',' || cast_list, ',')) AS entries(entry)
    WHERE trim(entry, ' ') <> ''
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY show_id) AS n FROM people
)
SELECT
    a.show_id AS show_id_a,
    b.show_id AS show_id_b,
    CAST(count(*) AS INT) AS n_shared,
    count(*) / (a.n + b.n - count(*)) AS similarity
FROM sized AS a JOIN sized AS b ON a.person = b.person AND a.show_id < b.show_id
GROUP BY a.show_id, b.show_id, a.n, b.n
HAVING 5 * count(*) >= 2 * (a.n + b.n - count(*))
