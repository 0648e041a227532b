-- Runs of consecutive snapshots in which a title stays the same.
WITH calendar AS (
    SELECT snapshot_date, count(*) AS n_rows,
        row_number() OVER days AS day_no,
        lag(snapshot_date) OVER days AS previous_date,
        lead(snapshot_date) OVER days AS next_date
    FROM title_snapshots
    GROUP BY snapshot_date
    WINDOW days AS (ORDER BY snapshot_date)
), runs AS (
    SELECT *, day_no - row_number() OVER (
        PARTITION BY show_id,
            show_type, title, director, cast_list, country, date_added, release_year, duration,
            listed_in, description
        ORDER BY day_no
    ) AS run
    FROM title_snapshots JOIN calendar USING (snapshot_date)
)
SELECT
    show_id,
    CAST(row_number() OVER (PARTITION BY show_id ORDER BY min(day_no)) AS INT) AS version_no,
    min(snapshot_date) AS valid_from,
    last(next_date ORDER BY day_no) AS valid_to,
    show_type, title, director, cast_list, country, date_added, release_year, duration,
    listed_in, description
FROM runs
GROUP BY run,
    show_id, show_type, title, director, cast_list, country, date_added, release_year,
    duration, listed_in, description
