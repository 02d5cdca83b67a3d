nullif(upper(trim(vin, ${space})), '')
