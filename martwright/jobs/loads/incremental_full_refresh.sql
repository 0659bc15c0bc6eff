SELECT event_id, event_type, user_id, event_time, event_properties, loaded_at, platform, batch_no
FROM event_batches
