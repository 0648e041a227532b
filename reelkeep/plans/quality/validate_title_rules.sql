-- Rows checked and failed per rule.
WITH outcomes AS (
    SELECT
        show_id SIMILAR TO 's[0-9]+' AS id_format,
        if(show_id IS NULL, NULL, count(*) OVER (PARTITION BY show_id) = 1) AS id_unique,
        show_type IN ('Movie', 'TV Show') AS type_known,
        trim(title, ' ') <> '' AS title_present,
        release_year SIMILAR TO '[0-9]{4}' AS year_format,
        duration SIMILAR TO '[0-9]+ (min|Seasons?)' AS duration_format,
        rating NOT SIMILAR TO '[0-9]+ (min|Seasons?)' AS rating_not_duration
    FROM titles_raw
), rules AS (
    SELECT unnest([
        'id_format', 'id_unique', 'type_known', 'title_present', 'year_format',
        'duration_format', 'rating_not_duration'
    ]) AS rule_name
)
SELECT
    rule_name,
    count(passed) AS n_checked,
    count(*) FILTER (NOT passed) AS n_failed,
    n_failed / nullif(n_checked, 0) AS fail_share
FROM rules
LEFT JOIN (UNPIVOT outcomes ON COLUMNS(*) INTO NAME rule_name VALUE passed) USING (rule_name)
GROUP BY rule_name
