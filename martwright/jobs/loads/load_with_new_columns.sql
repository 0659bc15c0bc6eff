SELECT event_id, event_type, user_id, event_time, event_properties, loaded_at,
       NULL::VARCHAR AS platform
FROM stored_events ANTI JOIN event_batches USING (event_id)
UNION ALL
SELECT event_id, event_type, user_id, event_time, event_properties, loaded_at, platform
FROM event_batches
