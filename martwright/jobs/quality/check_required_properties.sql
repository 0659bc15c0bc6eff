WITH parsed AS MATERIALIZED (
    -- DuckDB also takes NaN, Infinity and trailing commas, which JSON does not allow.
    SELECT event_type, CASE
        WHEN json_valid(event_properties) AND regexp_matches(event_properties, '^\s*\{')
            AND NOT regexp_matches(
                regexp_replace(event_properties, '"(\\.|[^"\\])*"', '""', 'g'),
                '(?i)nan|inf|,\s*[\]}]'
            )
        THEN event_properties
    END AS doc
    FROM raw_events
), rules AS (
    SELECT *, '/' || replace(replace(required_key, '~', '~0'), '/', '~1') AS pointer
    FROM (SELECT DISTINCT event_type, unnest(required_keys) AS required_key FROM tracking_plan)
)
SELECT r.event_type, required_key,
       count(p.event_type) AS events,
       count(p.event_type) - count(doc) AS unreadable_rows,
       count(doc) FILTER (coalesce(json_type(doc, pointer), 'NULL') = 'NULL') AS missing_rows
FROM rules r LEFT JOIN parsed p ON p.event_type = r.event_type
WHERE required_key IS NOT NULL
GROUP BY r.event_type, required_key
