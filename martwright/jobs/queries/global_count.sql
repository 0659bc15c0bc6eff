SELECT count(*) AS waiting_rows
FROM raw_events, (SELECT max(event_time) AS mark FROM stored_events)
WHERE mark IS NULL OR event_time > mark
