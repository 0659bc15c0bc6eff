SELECT user_id, event_type, count(*) AS event_count,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM raw_events
GROUP BY user_id, event_type
