WITH summary AS (
    SELECT count(*) AS n FROM raw_events GROUP BY user_id, event_type
), top_pairs AS (
    SELECT count(event_id) AS n FROM raw_events GROUP BY platform, event_type
    ORDER BY n DESC LIMIT 100
)
SELECT 'stg_events' AS model, 'view' AS relation_type,
       count(*) AS row_count, count(*) AS events_covered
FROM raw_events
UNION ALL
SELECT 'stg_event_summary', 'table', count(*), coalesce(sum(n), 0)::BIGINT FROM summary
UNION ALL
SELECT 'top_platform_events', 'table', count(*), coalesce(sum(n), 0)::BIGINT FROM top_pairs
UNION ALL
SELECT 'events_incremental', 'table', count(*), count(*) FROM raw_events
