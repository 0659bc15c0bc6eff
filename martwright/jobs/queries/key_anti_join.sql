SELECT 'stored' AS side, event_id, event_type, user_id, event_time, loaded_at
FROM stored_events ANTI JOIN event_batches USING (user_id, event_id)
UNION ALL
SELECT 'batch', event_id, event_type, user_id, event_time, loaded_at
FROM event_batches ANTI JOIN stored_events USING (user_id, event_id)
