WITH split AS (
    SELECT file_id, regexp_split_to_array(
        regexp_replace(file_text, '^\x{FEFF}', ''), '\r\n|\r|\n') AS texts
    FROM allowlist_files),
lines AS (
    SELECT file_id, generate_subscripts(texts, 1)::INT AS line_no,
        trim(unnest(texts), ${space}) AS line
    FROM split)
SELECT file_id, line_no,
    CASE WHEN regexp_matches(line, '(?is)^VIN[' || ${space} || ']*:.') THEN 'header'
         WHEN regexp_matches(line, '(?s)^\p{Nd}+\..') THEN 'entry'
         ELSE 'unrecognised' END AS kind,
    last_value(
        CASE WHEN kind = 'header' THEN upper(trim(substr(line, strpos(line, ':') + 1), ${space})) END
        IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY line_no) AS vin,
    CASE WHEN kind = 'entry' THEN substr(line, strpos(line, '.') + 1).${to_code} END AS frs
FROM lines WHERE line <> ''
