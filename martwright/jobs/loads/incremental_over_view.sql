WITH first_run AS (
    SELECT event_id, event_type, user_id, event_time, event_properties, 1 AS load_run
    FROM raw_events
    WHERE arrived_at < TIMESTAMP '2024-04-01'
)
SELECT * FROM first_run
UNION ALL
SELECT event_id, event_type, user_id, event_time, event_properties, 2
FROM raw_events, (SELECT max(event_time) AS mark FROM first_run)
WHERE mark IS NULL OR event_time > mark
