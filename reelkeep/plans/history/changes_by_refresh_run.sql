-- Each change with the first noon in Warsaw at or after its receipt.
WITH changes AS (
    SELECT DISTINCT change_id, show_id, changed_at, received_at FROM title_changes
), runs AS (
    SELECT DISTINCT CAST(moment AS DATE) + CAST(days_on AS INT) AS run_date,
        timezone('UTC', timezone('Europe/Warsaw', run_date + TIME '12:00')) AS run_at
    FROM changes, unnest([changed_at, received_at]) AS moments(moment), range(2) AS ahead(days_on)
)
SELECT
    picked.run_date,
    picked.run_at,
    count(*) AS n_changes,
    count(DISTINCT show_id) AS n_titles,
    count(*) FILTER (due.run_at < picked.run_at) AS n_overdue,
    max(epoch_us(picked.run_at) - epoch_us(changed_at)) / 1e6 AS max_wait_seconds
FROM changes
ASOF JOIN runs AS picked ON received_at <= picked.run_at
ASOF JOIN runs AS due ON changed_at <= due.run_at
GROUP BY ALL
