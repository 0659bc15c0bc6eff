SELECT event_time::DATE AS event_date, platform, count(*) AS row_count, count(event_id) AS events
FROM raw_events
GROUP BY event_date, platform
