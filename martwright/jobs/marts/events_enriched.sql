SELECT e.event_id, e.event_type, e.user_id, e.event_time, p.category,
       u.extracted_on, u.plan_name, u.country
FROM raw_events e
LEFT JOIN tracking_plan p ON p.event_type = e.event_type
ASOF LEFT JOIN (SELECT DISTINCT * FROM user_extracts) u
    ON u.user_id = e.user_id AND u.extracted_on <= e.event_time::DATE
