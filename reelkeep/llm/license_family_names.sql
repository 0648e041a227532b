-- The columns of license_labels that cover the names of the main licence families, for DuckDB.
WITH texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
), phrases AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER onwards AS two,
           lead(word, 2) OVER onwards || ' ' || lead(word, 3) OVER onwards AS next_two
    FROM placed
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY place)
), named AS (
    SELECT doc_id, place,
           CASE WHEN two = 'gnu general' AND next_two = 'public license' THEN 'gpl'
                WHEN two = 'apache license' THEN 'apache'
                WHEN two = 'cc by' THEN 'cc-by'
                WHEN two = 'mit license' THEN 'mit' END AS family
    FROM phrases
    WHERE family IS NOT NULL
)
SELECT doc_id,
       any_value(len(words)) AS n_words,
       count(family) AS n_base,
       min(place) AS first_word,
       max(place) AS last_word,
       coalesce(string_agg(DISTINCT family, ',' ORDER BY family), '') AS base_labels
FROM texts LEFT JOIN named USING (doc_id)
GROUP BY doc_id
