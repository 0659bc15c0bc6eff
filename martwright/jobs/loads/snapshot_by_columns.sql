-- A version is an unbroken run of extracts in which a user has the same values.
WITH extracts AS (
    SELECT extracted_on, row_number() OVER (ORDER BY extracted_on) AS extract_no,
           lead(extracted_on) OVER (ORDER BY extracted_on) AS next_on
    FROM (SELECT DISTINCT extracted_on FROM user_extracts)
), runs AS (
    SELECT *, extract_no - row_number() OVER (
        PARTITION BY user_id, plan_name, country ORDER BY extracted_on
    ) AS run_no
    FROM (SELECT DISTINCT user_id, extracted_on, plan_name, country FROM user_extracts)
    JOIN extracts USING (extracted_on)
)
SELECT user_id, plan_name, country, min(extracted_on) AS valid_from,
       CASE WHEN count(next_on) = count(*) THEN max(next_on) END AS valid_to
FROM runs
GROUP BY user_id, plan_name, country, run_no
