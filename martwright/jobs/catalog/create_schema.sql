SELECT 'absent' AS step, false AS is_present, 0::BIGINT AS relations, 0::BIGINT AS stored_rows
UNION ALL
SELECT 'stored_events', true, 1, count(*) FROM stored_events
UNION ALL
SELECT 'event_batches', true, 2, count(*) + (SELECT count(*) FROM stored_events) FROM event_batches
