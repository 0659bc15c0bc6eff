SELECT user_id, count(*) AS row_count
FROM raw_events
WHERE user_id IS NOT NULL
GROUP BY user_id
ORDER BY row_count DESC, user_id
LIMIT 100
