SELECT 'history' AS relation_name, true AS is_present, count(*) AS row_count FROM stored_events
UNION ALL
SELECT 'report', true, count(*) FROM stored_events
UNION ALL
SELECT unnest(['pending', 'recent', 'absent']), false, NULL
