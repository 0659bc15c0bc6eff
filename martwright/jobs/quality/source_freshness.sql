SELECT platform, event_type, count(*) AS row_count, max(arrived_at) AS last_arrived_at,
       CASE
           WHEN last_arrived_at < TIMESTAMP '2024-05-01' - INTERVAL 24 HOUR THEN 'error'
           WHEN last_arrived_at < TIMESTAMP '2024-05-01' - INTERVAL 12 HOUR THEN 'warn'
           ELSE 'pass'
       END AS status
FROM raw_events
GROUP BY platform, event_type
