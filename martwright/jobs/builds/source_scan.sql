SELECT event_id, event_type, user_id, event_time, event_properties, platform, arrived_at
FROM raw_events
