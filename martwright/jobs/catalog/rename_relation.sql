SELECT 'main' AS schema_role, 'live' AS relation_name, 'table' AS relation_type,
       count(*) AS row_count, count(DISTINCT event_id) AS distinct_ids
FROM raw_events
UNION ALL
SELECT 'main', 'report', 'view', count(*), count(DISTINCT event_id)
FROM raw_events
WHERE user_id IS NOT NULL
UNION ALL
SELECT 'archive', 'previous', 'table', count(*), count(DISTINCT event_id)
FROM stored_events
