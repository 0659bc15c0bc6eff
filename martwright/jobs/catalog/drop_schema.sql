SELECT 'before' AS step, true AS is_present, 2::BIGINT AS relations, count(*) AS stored_rows
FROM stored_events
UNION ALL
SELECT 'after', false, 0, 0
