-- The total variation distance between consecutive snapshots, per column.
WITH calendar AS (
    SELECT snapshot_date, count(*) AS n_rows,
        row_number() OVER days AS day_no,
        lag(snapshot_date) OVER days AS previous_date,
        lead(snapshot_date) OVER days AS next_date
    FROM title_snapshots
    GROUP BY snapshot_date
    WINDOW days AS (ORDER BY snapshot_date)
), cells AS (
    SELECT snapshot_date,
        unnest(['show_type', 'country', 'release_year', 'duration', 'listed_in']) AS column_name,
        unnest([
            show_type, country, coalesce(CAST(release_year AS VARCHAR), ''), duration, listed_in
        ]) AS text
    FROM title_snapshots
), shares AS (
    SELECT day_no, column_name, text, count(*) / n_rows AS share
    FROM cells JOIN calendar USING (snapshot_date)
    GROUP BY day_no, column_name, text, n_rows
), earlier AS (
    SELECT day_no + 1 AS day_no, column_name, text, share AS earlier_share FROM shares
)
SELECT
    snapshot_date,
    column_name,
    previous_date,
    sum(abs(coalesce(share, 0) - coalesce(earlier_share, 0))) / 2 AS drift,
    count(*) FILTER (earlier_share IS NULL) AS n_new_values,
    count(*) FILTER (share IS NULL) AS n_lost_values
FROM (SELECT * FROM shares FULL JOIN earlier USING (day_no, column_name, text))
JOIN calendar USING (day_no)
WHERE day_no > 1
GROUP BY ALL
