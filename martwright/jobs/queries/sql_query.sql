SELECT user_id, event_type, count(*) AS events, max(event_time) AS last_event_time
FROM raw_events
WHERE event_type IN ('purchase', 'editor''s_pick') AND event_time >= TIMESTAMP '2024-03-16'
GROUP BY user_id, event_type
