SELECT event_id, event_type, event_type || '_v2' AS appended, 'app''s:' || event_type AS prepended
FROM raw_events
