-- Breadth-first search from the most credited person.
WITH RECURSIVE people AS (
    SELECT DISTINCT show_id, trim(entry, ' ') AS person
    FROM titles_published, unnest(split(director || ',' || cast_list, ',')) AS entries(entry)
    WHERE trim(entry, ' ') <> ''
), credited AS (
    SELECT person, count(*) AS n_titles FROM people GROUP BY person
), neighbours AS (
    SELECT DISTINCT a.person, b.person AS neighbour
    FROM people AS a JOIN people AS b USING (show_id)
), reached(person, hops) USING KEY (person) AS (
    (SELECT person, 0 FROM credited ORDER BY n_titles DESC, person LIMIT 1)
    UNION ALL
    SELECT DISTINCT neighbour, hops + 1
    FROM reached JOIN neighbours USING (person)
    WHERE neighbour NOT IN (SELECT person FROM recurring.reached)
)
SELECT person, n_titles, hops FROM credited LEFT JOIN reached USING (person)
