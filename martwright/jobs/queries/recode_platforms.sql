SELECT CASE
           WHEN upper(platform) IN ('IOS', 'ANDROID') THEN 'mobile'
           WHEN upper(platform) IN ('WEB', 'DESKTOP') THEN 'computer'
           ELSE lower(platform)
       END AS platform_group,
       upper(event_type) AS type_upper,
       count(*) AS row_count
FROM raw_events
GROUP BY platform_group, type_upper
