WITH activity AS (
    SELECT DISTINCT user_id, event_time::DATE AS active_on
    FROM raw_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT event_date,
       count(DISTINCT user_id) FILTER (active_on = event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (active_on > event_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT active_on AS event_date FROM activity)
JOIN activity ON active_on BETWEEN event_date - 27 AND event_date
GROUP BY event_date
