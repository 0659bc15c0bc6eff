WITH parsed AS MATERIALIZED (
    -- DuckDB also takes NaN, Infinity and trailing commas, which JSON does not allow.
    SELECT event_id, CASE
        WHEN json_valid(event_properties) AND regexp_matches(event_properties, '^\s*\{')
            AND NOT regexp_matches(
                regexp_replace(event_properties, '"(\\.|[^"\\])*"', '""', 'g'),
                '(?i)nan|inf|,\s*[\]}]'
            )
        THEN event_properties
    END AS doc
    FROM raw_events
)
SELECT event_id,
       doc IS NOT NULL AS is_object,
       len(json_keys(doc))::INTEGER AS key_count,
       if(json_type(doc, '$.screen') = 'VARCHAR', doc ->> '$.screen', NULL) AS screen,
       if(json_type(doc, '$.campaign.channel') = 'VARCHAR', doc ->> '$.campaign.channel', NULL)
           AS campaign_channel,
       if(json_type(doc, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          try_cast(doc ->> '$.amount' AS DOUBLE), NULL) AS amount
FROM parsed
