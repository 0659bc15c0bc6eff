-- Events that pass their checks at once are the same rows as the mended ones.
WITH once AS (
    SELECT * FROM raw_events
    WHERE event_id IN (SELECT event_id FROM raw_events GROUP BY event_id HAVING count(*) = 1)
), users AS (
    SELECT DISTINCT * FROM user_extracts
    WHERE extracted_on = (SELECT max(extracted_on) FROM user_extracts)
), facts AS (
    SELECT (SELECT count(*) FROM raw_events) AS raw_rows,
           (SELECT count(*) FROM raw_events) = (SELECT count(*) FROM once) AS events_pass,
           (SELECT count(*) = count(DISTINCT user_id) FROM users) AS users_pass
), models (model, needs_events, needs_users, size) AS (
    SELECT 'events', true, false, count(*) FROM once
    UNION ALL
    SELECT 'summary', true, false, count(*) FROM (SELECT DISTINCT user_id, event_type FROM once)
    UNION ALL SELECT 'users', false, true, count(*) FROM users
    UNION ALL SELECT 'plans', false, true, count(*) FROM (SELECT DISTINCT plan_name FROM users)
    UNION ALL SELECT 'activity', true, true, count(*) FROM users SEMI JOIN once USING (user_id)
), outcomes AS (
    SELECT attempt, model, size, raw_rows,
           CASE
               WHEN needs_users AND NOT users_pass
                 OR needs_events AND NOT events_pass AND attempt = 1
                   THEN if(model IN ('events', 'users'), 'failed', 'skipped')
               WHEN attempt = 1 OR needs_events AND NOT events_pass THEN 'built'
               ELSE 'kept'
           END AS status
    FROM models, facts, (VALUES (1), (2)) AS attempts (attempt)
)
SELECT attempt, model, status,
       CASE WHEN status = 'failed' AND model = 'events' THEN raw_rows
            WHEN status <> 'skipped' THEN size END AS row_count
FROM outcomes
