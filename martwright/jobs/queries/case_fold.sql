SELECT upper(event_type) AS type_upper, min(lower(event_type)) AS type_lower,
       count(DISTINCT event_type) AS spellings, count(*) AS row_count
FROM raw_events
GROUP BY type_upper
HAVING spellings > 1
