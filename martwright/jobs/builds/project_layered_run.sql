WITH summary AS (
    SELECT DISTINCT user_id, event_type FROM raw_events
), categories AS (
    SELECT DISTINCT user_id, category FROM summary LEFT JOIN tracking_plan USING (event_type)
), relations (schema_role, relation_name, relation_type, row_count) AS (
    SELECT 'staging', 'stg_events', 'view', count(*) FROM raw_events
    UNION ALL SELECT 'staging', 'stg_event_summary', 'table', count(*) FROM summary
    UNION ALL SELECT 'marts', 'fct_user_categories', 'table', count(*) FROM categories
    UNION ALL
    SELECT 'marts', 'category_totals', 'view', count(*)
    FROM (SELECT DISTINCT category FROM categories)
)
SELECT *, (SELECT count(*) FROM raw_events) AS events_covered FROM relations
