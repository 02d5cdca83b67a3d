SELECT source_row, array_to_string(list_transform(
    [issue_key, summary, found_datetime, frs, tpv, severity, vin, status, program],
    lambda text: CASE WHEN regexp_matches(text, '[,"\r\n]')
                      THEN '"' || replace(text, '"', '""') || '"'
                      ELSE coalesce(text, '') END), ',') AS csv_record
FROM issue_rows
