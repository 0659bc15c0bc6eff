SELECT event_id, event_type, user_id, event_time, event_properties, arrived_at,
       count(*) OVER (PARTITION BY event_id) AS deliveries
FROM raw_events
WHERE event_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY event_id
    ORDER BY arrived_at DESC, event_time DESC NULLS LAST, user_id DESC NULLS LAST,
             event_type DESC NULLS LAST, event_properties DESC NULLS LAST
)
