-- Each snapshot's size against the last accepted one.
WITH RECURSIVE calendar AS (
    SELECT snapshot_date, count(*) AS n_rows,
        row_number() OVER days AS day_no,
        lag(snapshot_date) OVER days AS previous_date,
        lead(snapshot_date) OVER days AS next_date
    FROM title_snapshots
    GROUP BY snapshot_date
    WINDOW days AS (ORDER BY snapshot_date)
), decisions AS (
    SELECT day_no, snapshot_date, n_rows, CAST(NULL AS BIGINT) AS baseline_rows,
        true AS is_accepted, snapshot_date AS serving_date, n_rows AS serving_rows
    FROM calendar
    WHERE day_no = 1
    UNION ALL
    SELECT today.day_no, today.snapshot_date, today.n_rows, serving_rows,
        today.n_rows * 10 >= serving_rows * 9 AS passes,
        if(passes, today.snapshot_date, serving_date),
        if(passes, today.n_rows, serving_rows)
    FROM decisions JOIN calendar AS today ON today.day_no = decisions.day_no + 1
)
SELECT * EXCLUDE (day_no, serving_rows) FROM decisions
