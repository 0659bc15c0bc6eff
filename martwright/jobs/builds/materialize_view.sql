SELECT event_id, event_type, user_id, event_time, event_properties
FROM raw_events
WHERE event_type = 'purchase'
