SELECT if(event_id IS NULL, 'not_null', 'unique') AS check_name, event_id, count(*) AS row_count,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM raw_events
GROUP BY event_id
HAVING event_id IS NULL OR count(*) > 1
