SELECT date_trunc('month', make_timestamp(epoch_us(fetched_at)))::DATE AS fetch_month, field_name,
    CASE coalesce(json_type(fields, '/' || field_name), 'unreadable')
        WHEN 'unreadable' THEN 'unreadable' WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'object'
        ELSE 'number' END AS shape,
    count(*) AS records, min(record_id) AS first_record_id
FROM (SELECT *, unnest(coalesce(json_keys(fields), [''])) AS field_name FROM (${fetched_tickets}))
GROUP BY ALL
