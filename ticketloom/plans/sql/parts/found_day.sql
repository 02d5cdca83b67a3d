try_cast(regexp_extract(found_datetime, '^\d{4}-\d\d-\d\d') AS DATE)
