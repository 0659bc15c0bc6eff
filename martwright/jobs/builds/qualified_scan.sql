SELECT loaded_at, count(*) AS row_count
FROM stored_events
GROUP BY loaded_at
