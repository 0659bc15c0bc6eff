SELECT user_id, count(*) AS row_count, min(arrived_at) AS first_arrived_at
FROM raw_events
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_extracts)
GROUP BY user_id
