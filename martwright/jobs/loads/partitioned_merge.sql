-- A batch holds each id once, so an id's last correction stands for each of its stored copies.
WITH last_corrections AS (
    SELECT event_id, event_type, user_id, event_time, event_properties, loaded_at
    FROM event_corrections
    QUALIFY batch_no = max(batch_no) OVER (PARTITION BY event_id)
)
SELECT *, event_time::DATE AS event_date FROM (
    SELECT event_id, event_type, user_id, event_time, event_properties, loaded_at
    FROM stored_events ANTI JOIN last_corrections USING (event_id)
    UNION ALL
    SELECT c.* FROM last_corrections c LEFT JOIN stored_events USING (event_id)
)
