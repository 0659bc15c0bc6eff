SELECT *, 'event_id,event_type,user_id,event_time,event_properties,loaded_at' AS column_names
FROM (
    SELECT 'before' AS step, count(*) AS row_count FROM stored_events
    UNION ALL
    SELECT 'after', 0
)
