WITH winners AS (
    SELECT event_id, event_type, user_id, event_time, event_properties, loaded_at
    FROM event_batches
    WHERE event_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY event_id
        ORDER BY batch_no DESC, loaded_at DESC, event_time DESC NULLS LAST, user_id DESC NULLS LAST,
                 event_type DESC NULLS LAST, event_properties DESC NULLS LAST
    )
)
SELECT event_id, event_type, user_id, event_time, event_properties, loaded_at
FROM stored_events ANTI JOIN winners USING (event_id)
UNION ALL
SELECT w.* FROM winners w LEFT JOIN stored_events t ON t.event_id = w.event_id
