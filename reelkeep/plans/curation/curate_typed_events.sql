-- Each user's newest complete event of each type.
WITH complete AS (
    SELECT * FROM events WHERE COLUMNS(*) IS NOT NULL
), cleaned AS (
    SELECT event_id, ts, user_id, trim(event_type, ' ') AS event_type, value
    FROM complete
    WHERE NOT isnan(value)
)
SELECT * FROM cleaned
QUALIFY row_number() OVER (
    PARTITION BY user_id, lower(event_type) ORDER BY ts DESC, event_id, event_type, value
) = 1
