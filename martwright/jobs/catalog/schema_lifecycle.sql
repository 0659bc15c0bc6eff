SELECT unnest([1, 2, 3, 4]) AS stage, 'prod' AS schema_role, true AS is_present,
       1::BIGINT AS relations, count(*) AS stored_rows
FROM stored_events
UNION ALL SELECT unnest([1, 2]), 'dev', true, 2, count(*) FROM event_batches
UNION ALL SELECT 3, 'dev', false, 0, 0
UNION ALL SELECT 4, 'dev', true, 0, 0
