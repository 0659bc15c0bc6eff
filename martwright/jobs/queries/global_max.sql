SELECT max(event_time) AS high_water, max(loaded_at) AS last_loaded_at
FROM stored_events
