SELECT event_time::DATE AS event_date, platform,
       count(*) AS events, count(DISTINCT user_id) AS users,
       CASE
           WHEN max(max(arrived_at)) OVER (PARTITION BY event_date) < TIMESTAMP '2024-04-25' THEN 1
           ELSE 2
       END AS built_in_run
FROM raw_events
WHERE event_time IS NOT NULL
GROUP BY event_date, platform
