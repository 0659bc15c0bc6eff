SELECT catalog_name, wanted,
       count(*) FILTER (upper(schema_name) = upper(wanted)) AS match_count,
       match_count > 0 AS is_present
FROM info_schemata,
     (SELECT unnest(['staging', 'MARTS', 'no_such_schema', 'test'' OR ''1''=''1']) AS wanted)
GROUP BY catalog_name, wanted
