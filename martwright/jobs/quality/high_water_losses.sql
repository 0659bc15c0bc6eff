WITH days AS (
    SELECT arrived_at::DATE AS arrival_date, max(event_time) AS newest FROM raw_events GROUP BY 1
), marks AS (
    SELECT arrival_date,
           (SELECT max(newest) FROM days e WHERE e.arrival_date < d.arrival_date) AS high_water
    FROM days d
)
SELECT arrival_date, high_water,
       count(*) AS arrived_rows,
       count(*) FILTER (high_water IS NULL OR event_time > high_water) AS loaded_rows,
       count(*) FILTER (event_time = high_water) AS tied_rows,
       count(*) FILTER (event_time < high_water) AS late_rows,
       count(*) FILTER (high_water IS NOT NULL AND event_time IS NULL) AS untimed_rows
FROM raw_events JOIN marks ON arrived_at::DATE = arrival_date
GROUP BY arrival_date, high_water
