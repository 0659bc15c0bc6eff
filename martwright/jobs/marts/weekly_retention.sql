WITH activity AS (
    SELECT user_id, date_trunc('week', event_time)::DATE AS week_start
    FROM (
        SELECT user_id, event_time FROM stored_events
        UNION ALL
        SELECT user_id, event_time FROM raw_events
    )
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), members AS (
    SELECT user_id, min(week_start) AS cohort_week FROM activity GROUP BY user_id
), cohorts AS (
    SELECT cohort_week, count(*) AS cohort_users FROM members GROUP BY cohort_week
)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INTEGER AS week_no,
       count(DISTINCT user_id) AS active_users, cohort_users,
       active_users / cohort_users AS retention
FROM activity JOIN members USING (user_id) JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week_no, cohort_users
