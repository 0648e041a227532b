-- The twenty titles with the highest BM25 score for each saved search.
WITH texts AS (
    SELECT show_id, regexp_extract_all(lower(title || ' ' || description), '[\pL\p{Nd}]+') AS words
    FROM titles_published
), corpus AS (
    SELECT count(*) AS n, avg(len(words)) AS mean_words FROM texts
), postings AS (
    SELECT show_id, word, len(words) AS n_words, count(*) AS f,
        count(*) OVER (PARTITION BY word) AS d
    FROM texts, unnest(words) AS w(word)
    GROUP BY show_id, word, n_words
), terms AS (
    SELECT search_text, unnest(split(search_text, ' ')) AS word
    FROM unnest(['heist detective city', 'haunted winter house', 'lost colony signal'])
        AS searches(search_text)
), scores AS (
    SELECT search_text, show_id, sum(
        ln(1 + (n - d + 0.5) / (d + 0.5))
            * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * n_words / mean_words))
    ) AS score
    FROM corpus, terms JOIN postings USING (word)
    GROUP BY ALL
)
SELECT
    search_text,
    CAST(row_number() OVER (
        PARTITION BY search_text ORDER BY round(score, 9) DESC, show_id
    ) AS INT) AS place,
    show_id,
    score
FROM scores
QUALIFY place <= 20
