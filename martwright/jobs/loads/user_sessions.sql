WITH marked AS (
    SELECT user_id, event_time, event_type,
           event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
               > INTERVAL 30 MINUTE AS follows_pause
    FROM raw_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY user_id ORDER BY event_time)
               AS session_no
    FROM marked
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS events, count(*) FILTER (event_type = 'purchase') AS purchases
FROM numbered
GROUP BY user_id, session_no
