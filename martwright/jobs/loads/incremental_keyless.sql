WITH figures AS (
    SELECT event_id, count(*) AS row_count,
           min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
    FROM (
        SELECT event_id, loaded_at FROM stored_events
        UNION ALL
        SELECT event_id, loaded_at FROM event_batches
    )
    GROUP BY event_id
)
SELECT 'merge' AS strategy, * FROM figures
UNION ALL
SELECT 'delete+insert', * FROM figures
