-- Each snapshot against the one before.
WITH calendar AS (
    SELECT snapshot_date, count(*) AS n_rows,
        row_number() OVER days AS day_no,
        lag(snapshot_date) OVER days AS previous_date,
        lead(snapshot_date) OVER days AS next_date
    FROM title_snapshots
    GROUP BY snapshot_date
    WINDOW days AS (ORDER BY snapshot_date)
), present AS (
    SELECT day_no, show_id, min(day_no) OVER (PARTITION BY show_id) AS first_day_no,
        row(
            show_type, title, director, cast_list, country, date_added, release_year, duration,
            listed_in, description
        ) AS content
    FROM title_snapshots JOIN calendar USING (snapshot_date)
), earlier AS (
    SELECT day_no + 1 AS day_no, show_id, content AS earlier_content FROM present
)
SELECT
    snapshot_date,
    count(content) AS n_titles,
    count(*) FILTER (first_day_no = day_no) AS n_new,
    count(*) FILTER (first_day_no < day_no AND earlier_content IS NULL) AS n_returned,
    count(content) FILTER (
        earlier_content IS NOT NULL AND content IS DISTINCT FROM earlier_content
    ) AS n_changed,
    count(*) FILTER (content IS NOT DISTINCT FROM earlier_content) AS n_unchanged,
    count(*) FILTER (content IS NULL) AS n_removed
FROM (SELECT * FROM present FULL JOIN earlier USING (day_no, show_id))
JOIN calendar USING (day_no)
GROUP BY snapshot_date
