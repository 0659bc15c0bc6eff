SELECT user_id, event_type, count(*) AS event_count,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       CASE
           WHEN max(arrived_at) < TIMESTAMP '2024-04-01' THEN 1
           WHEN max(arrived_at) < TIMESTAMP '2024-04-16' THEN 2
           ELSE 3
       END AS last_run
FROM raw_events
GROUP BY user_id, event_type
