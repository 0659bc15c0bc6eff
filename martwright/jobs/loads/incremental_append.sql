SELECT event_id, event_type, user_id, event_time, event_properties, loaded_at FROM stored_events
UNION ALL
SELECT event_id, event_type, user_id, event_time, event_properties, loaded_at FROM event_batches
