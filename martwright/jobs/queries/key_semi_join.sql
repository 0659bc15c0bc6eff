SELECT event_id, event_type, user_id, event_time, event_properties, loaded_at
FROM stored_events
WHERE event_id IN (SELECT event_id FROM event_batches)
