WITH delivered AS (
    SELECT batch_no, event_id,
           list_sort(list(DISTINCT event_type)) AS types,
           list_sort(list(DISTINCT user_id)) AS users,
           list_sort(list(DISTINCT event_time)) AS times,
           list_sort(list(DISTINCT event_properties)) AS properties
    FROM event_batches
    WHERE event_id IS NOT NULL
    GROUP BY batch_no, event_id
), kept AS (
    SELECT event_id,
           list_sort(list(DISTINCT event_type)) AS types,
           list_sort(list(DISTINCT user_id)) AS users,
           list_sort(list(DISTINCT event_time)) AS times,
           list_sort(list(DISTINCT event_properties)) AS properties
    FROM stored_events
    GROUP BY event_id
), compared AS (
    -- Nulls inside lists are equal to each other, and a missing list gives null.
    SELECT batch_no, event_id,
           b.types <> t.types AS type_changed, b.users <> t.users AS user_changed,
           b.times <> t.times AS time_changed, b.properties <> t.properties AS properties_changed
    FROM delivered b LEFT JOIN kept t USING (event_id)
)
SELECT batch_no, event_id,
       CASE
           WHEN type_changed IS NULL THEN 'new'
           WHEN type_changed OR user_changed OR time_changed OR properties_changed THEN 'changed'
           ELSE 'same'
       END AS status,
       type_changed, user_changed, time_changed, properties_changed
FROM compared
