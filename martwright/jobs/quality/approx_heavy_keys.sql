SELECT user_id, event_type, count(*) AS estimated_rows
FROM raw_events
GROUP BY user_id, event_type
HAVING count(*) * 1000 > (SELECT count(*) FROM raw_events)
