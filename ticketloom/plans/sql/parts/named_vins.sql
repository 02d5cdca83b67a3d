-- The VINs of the rows of `tickets`.
WITH RECURSIVE nodes(record_id, node) AS (
    SELECT record_id, fields -> 'customfield_11731' FROM tickets
    UNION ALL
    SELECT record_id, unnest(CASE json_type(node)
        WHEN 'ARRAY' THEN json_extract(node, '$[*]')
        ELSE list_filter(json_extract(node, ['$.value', '$.name', '$.key']),
                         lambda j: json_type(j) <> 'NULL')[1:1] END)
    FROM nodes WHERE json_type(node) IN ('ARRAY', 'OBJECT'))
SELECT DISTINCT record_id, upper(trim(node ->> '$', ${space})) AS vin
FROM nodes
WHERE json_type(node) NOT IN ('ARRAY', 'OBJECT') AND node::VARCHAR NOT IN ('false', '0', '0.0')
    AND vin <> ''
