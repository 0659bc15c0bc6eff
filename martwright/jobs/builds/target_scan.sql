WITH batch AS (
    SELECT event_id, event_type, user_id, event_time, event_properties, loaded_at
    FROM event_batches
    WHERE coalesce(loaded_at > (SELECT max(loaded_at) FROM stored_events), true)
)
SELECT event_id, event_type, user_id, event_time, event_properties, loaded_at
FROM stored_events ANTI JOIN batch USING (event_id)
UNION ALL
SELECT * FROM batch
