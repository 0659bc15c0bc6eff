SELECT row_number() OVER (
           ORDER BY event_time NULLS LAST, event_id NULLS LAST,
                    user_id NULLS LAST, event_type NULLS LAST
       ) AS row_no,
       event_time, event_id, user_id, event_type
FROM raw_events
