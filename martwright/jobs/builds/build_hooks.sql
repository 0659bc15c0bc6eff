WITH loaded AS (
    SELECT loaded_at FROM stored_events
    UNION ALL
    SELECT loaded_at FROM event_batches WHERE event_id IS NOT NULL
)
SELECT 'pre_1' AS hook, 1 AS hook_no, count(*) AS row_count, max(loaded_at) AS last_loaded_at
FROM stored_events
UNION ALL SELECT 'pre_2', 2, count(*), max(loaded_at) FROM stored_events
UNION ALL SELECT 'post_1', 3, count(*), max(loaded_at) FROM loaded
UNION ALL SELECT 'post_2', 4, count(*), max(loaded_at) FROM loaded
