SELECT platform,
       CASE
           WHEN event_time IS NULL THEN 'untimed'
           WHEN arrived_at < event_time THEN 'clock_ahead'
           WHEN arrived_at <= event_time + INTERVAL 1 HOUR THEN 'within_an_hour'
           WHEN arrived_at <= event_time + INTERVAL 1 DAY THEN 'within_a_day'
           ELSE 'later'
       END AS punctuality,
       count(*) AS row_count
FROM raw_events
GROUP BY platform, punctuality
