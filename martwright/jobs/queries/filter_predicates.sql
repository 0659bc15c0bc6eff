SELECT event_id, event_type, user_id, event_time, event_properties, platform, arrived_at
FROM raw_events
WHERE upper(platform) IN ('IOS', 'ANDROID') AND event_type = 'purchase'
   OR upper(event_type) = 'APP_ERROR'
