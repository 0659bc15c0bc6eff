SELECT date_trunc('hour', event_time) AS hour_start, platform,
       count(event_id) AS events,
       count(event_id) FILTER (arrived_at > event_time + INTERVAL 1 HOUR) AS late_events
FROM raw_events
WHERE event_time IS NOT NULL
GROUP BY hour_start, platform
