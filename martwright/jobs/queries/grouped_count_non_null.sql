SELECT platform, event_type,
       count(event_id) AS with_id, count(user_id) AS with_user, count(event_time) AS with_time
FROM raw_events
GROUP BY platform, event_type
