-- One version per snapshot, then the rollback; only the last two stay readable.
WITH calendar AS (
    SELECT snapshot_date, count(*) AS n_rows,
        row_number() OVER days AS day_no,
        lag(snapshot_date) OVER days AS previous_date,
        lead(snapshot_date) OVER days AS next_date
    FROM title_snapshots
    GROUP BY snapshot_date
    WINDOW days AS (ORDER BY snapshot_date)
), loads AS (
    SELECT count(*) AS n_loads FROM calendar
), versions AS (
    SELECT day_no AS version_no, snapshot_date, 'load' AS operation, n_rows FROM calendar
    UNION ALL
    SELECT n_loads + 1, snapshot_date, 'rollback', n_rows
    FROM calendar JOIN loads ON day_no = greatest(n_loads - 1, 1)
)
SELECT
    CAST(version_no AS INT) AS version_no,
    snapshot_date,
    operation,
    n_rows,
    version_no > n_loads AS is_current,
    if(version_no >= n_loads, n_rows, NULL) AS readable_rows
FROM versions, loads
