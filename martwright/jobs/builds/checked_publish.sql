WITH ids AS (
    SELECT event_id, count(*) AS n FROM raw_events GROUP BY event_id
), first_try AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS candidate_rows,
           count(event_id) FILTER (n > 1) AS repeated_ids,
           coalesce(sum(n) FILTER (event_id IS NULL), 0)::BIGINT AS null_ids
    FROM ids
)
SELECT 1 AS attempt, candidate_rows, repeated_ids, null_ids,
       repeated_ids + null_ids = 0 AS published,
       CASE WHEN published THEN candidate_rows ELSE (SELECT count(*) FROM stored_events) END
           AS live_rows
FROM first_try
UNION ALL
SELECT 2, count(event_id), 0, 0, true, count(event_id) FROM ids WHERE n = 1
