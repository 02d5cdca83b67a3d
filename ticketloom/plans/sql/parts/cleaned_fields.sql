-- The rows of `records`, whose `fields` is a JSON object or null, with their text columns.
WITH RECURSIVE raw AS MATERIALIZED (
    SELECT *,
        list_transform(
            json_extract(fields, ['$.summary', '$.customfield_17433', '$.customfield_10226.value',
                                  '$.status.name', '$.customfield_10800.value']),
            lambda j: CASE WHEN json_type(j) = 'VARCHAR' THEN j ->> '$' END) AS strings,
        list_transform(
            json_extract(fields, ['$.customfield_17403.fields.summary', '$.customfield_13600',
                                  '$.customfield_11731']),
            lambda j: CASE WHEN j::VARCHAR NOT IN ('false', '0', '0.0', '[]', '{}')
                           THEN j ->> '$' END) AS texts
    FROM records),
-- Masks the innermost pairs of brackets until none is left.
masked(summary, mask) AS (
    SELECT DISTINCT strings[1], regexp_replace(strings[1], '[^\[\]/]', 'x', 'g') FROM raw
    UNION ALL
    SELECT summary, regexp_replace(
        mask, '\[[x/]*\]', repeat('x', length(regexp_extract(mask, '\[[x/]*\]'))))
    FROM masked WHERE regexp_matches(mask, '\[[x/]*\]'))
SELECT raw.* EXCLUDE (strings, texts),
    coalesce(trim(
        if(regexp_matches(mask, '^[^\[]*/'), left(summary, strpos(mask, '/') - 1), summary),
        ${space}), '') AS summary,
    coalesce(strings[2], '').replace('T', ' ').replace('.000+0700', 'GMT+7') AS found_datetime,
    coalesce(texts[1], '').${to_code} AS frs,
    coalesce(texts[2], '').${to_code} AS tpv,
    strings[3] AS severity, strings[4] AS status, strings[5] AS program,
    upper(trim(coalesce(texts[3], ''), ${space})) AS whole_vin
FROM raw
LEFT JOIN (FROM masked WHERE NOT regexp_matches(mask, '\[[x/]*\]')) ON summary = strings[1]
