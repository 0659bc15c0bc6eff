SELECT platform, event_type, count(event_id) AS events
FROM raw_events
GROUP BY platform, event_type
ORDER BY count(event_id) DESC, platform NULLS LAST, event_type NULLS LAST
LIMIT 100
