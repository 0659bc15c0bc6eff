SELECT event_type,
       if(event_type IN (SELECT event_type FROM tracking_plan), 'retired', 'unplanned') AS reason,
       count(*) AS row_count,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM raw_events
WHERE event_type IS NOT NULL
  AND event_type NOT IN (SELECT event_type FROM tracking_plan WHERE is_active)
GROUP BY event_type
