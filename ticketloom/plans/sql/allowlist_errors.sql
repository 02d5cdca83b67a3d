WITH lines AS MATERIALIZED (${allowlist_lines})
SELECT file_id, line_no,
    CASE WHEN kind = 'unrecognised' THEN 'unrecognised_line'
         WHEN vin IS NULL THEN 'entry_before_vin'
         ELSE 'empty_frs' END AS error, vin
FROM lines WHERE kind = 'unrecognised' OR vin IS NULL OR frs = ''
UNION ALL
SELECT file_id, min(line_no), 'vin_without_entry', vin
FROM lines WHERE vin IS NOT NULL GROUP BY file_id, vin HAVING count(nullif(frs, '')) = 0
UNION ALL
SELECT file_id, 0, 'no_vin', NULL
FROM allowlist_files WHERE file_id NOT IN (SELECT file_id FROM lines WHERE kind = 'header')
