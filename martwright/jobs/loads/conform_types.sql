WITH forms AS (
    SELECT '[+-]?(\d+\.?\d*|\.\d+)' AS decimal_form,
           '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?' AS time_form
), texts AS (
    SELECT row_id, nullif(trim(COLUMNS(* EXCLUDE (row_id)), ' '), '') FROM revenue_events
), typed AS (
    SELECT
        row_id,
        texts AS given,
        if(regexp_full_match(user_ref, '[+-]?\d+'), try_cast(user_ref AS BIGINT), NULL) AS user_ref,
        if(regexp_full_match(amount, decimal_form), try_cast(amount AS DECIMAL(12, 2)), NULL)
            AS amount,
        if(regexp_full_match(fx_rate, decimal_form || '([eE][+-]?\d+)?')
               AND isfinite(try_cast(fx_rate AS DOUBLE)),
           try_cast(fx_rate AS DOUBLE), NULL) AS fx_rate,
        if(length(currency) <= 3, currency, NULL) AS currency,
        if(lower(is_refund) IN ('true', 'false', '1', '0'), try_cast(is_refund AS BOOLEAN), NULL)
            AS is_refund,
        if(regexp_full_match(billing_date, '\d{4}-\d\d-\d\d') AND billing_date >= '0001',
           try_cast(billing_date AS DATE), NULL) AS billing_date,
        if(regexp_full_match(paid_at, time_form) AND paid_at >= '0001',
           try_cast(paid_at AS TIMESTAMP), NULL) AS paid_at,
        if(regexp_full_match(client_time, time_form || '[+-]((0\d|1[0-7]):[0-5]\d|18:00)')
               AND client_time >= '0001',
           try_cast(client_time AS TIMESTAMPTZ), NULL) AS client_time,
        -- DuckDB also takes NaN, Infinity and trailing commas, which JSON does not allow.
        if(json_valid(details) AND NOT regexp_matches(
               regexp_replace(details, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'),
           details, NULL) AS details
    FROM texts, forms
)
SELECT * EXCLUDE (given, details),
       (given.user_ref IS NOT NULL AND user_ref IS NULL)::INTEGER
       + (given.amount IS NOT NULL AND amount IS NULL)::INTEGER
       + (given.fx_rate IS NOT NULL AND fx_rate IS NULL)::INTEGER
       + (given.currency IS NOT NULL AND currency IS NULL)::INTEGER
       + (given.is_refund IS NOT NULL AND is_refund IS NULL)::INTEGER
       + (given.billing_date IS NOT NULL AND billing_date IS NULL)::INTEGER
       + (given.paid_at IS NOT NULL AND paid_at IS NULL)::INTEGER
       + (given.client_time IS NOT NULL AND client_time IS NULL)::INTEGER
       + (given.details IS NOT NULL AND details IS NULL)::INTEGER AS bad_values
FROM typed
