-- A row opens a version when its update time is after that of all the user's earlier rows.
WITH openings AS (
    SELECT user_id, plan_name, country, updated_at AS valid_from
    FROM (SELECT DISTINCT * FROM user_extracts WHERE updated_at IS NOT NULL)
    QUALIFY coalesce(updated_at > max(updated_at) OVER (
        PARTITION BY user_id ORDER BY extracted_on ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to
FROM openings
