-- The rows that each snapshot has and the one before lacks, and the ids that it has lost.
WITH calendar AS (
    SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM title_snapshots
    GROUP BY snapshot_date
), earlier AS (
    SELECT title_snapshots.* REPLACE (next_date AS snapshot_date)
    FROM title_snapshots JOIN calendar USING (snapshot_date)
    WHERE next_date IS NOT NULL
)
SELECT snapshot_date, 'upsert' AS change_kind, * EXCLUDE (snapshot_date)
FROM (SELECT * FROM title_snapshots EXCEPT SELECT * FROM earlier)
UNION ALL BY NAME
SELECT snapshot_date, 'delete' AS change_kind, show_id
FROM earlier ANTI JOIN title_snapshots USING (snapshot_date, show_id)
