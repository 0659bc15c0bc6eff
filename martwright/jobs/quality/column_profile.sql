WITH frequencies AS (
    SELECT column_name, cell, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_events)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, cell
)
SELECT column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       count(cell) AS distinct_count,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
       null_count = 0 AND top_count <= 1 AS is_key
FROM (SELECT column_name FROM (DESCRIBE raw_events)) LEFT JOIN frequencies USING (column_name)
GROUP BY column_name
