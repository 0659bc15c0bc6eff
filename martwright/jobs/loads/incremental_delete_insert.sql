-- A row survives unless a later batch delivers its key.
SELECT event_id, event_type, user_id, event_time, event_properties, loaded_at
FROM stored_events t
WHERE NOT EXISTS (
    SELECT 1 FROM event_batches b WHERE b.event_id = t.event_id
)
UNION ALL
SELECT event_id, event_type, user_id, event_time, event_properties, loaded_at
FROM event_batches t
WHERE NOT EXISTS (
    SELECT 1 FROM (SELECT DISTINCT batch_no, event_id FROM event_batches) b
    WHERE b.event_id = t.event_id AND b.batch_no > t.batch_no
)
