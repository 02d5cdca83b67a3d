SELECT vin, frs, count(*) AS files, max(listed_on) AS last_listed_on,
    count(*) OVER (PARTITION BY vin) AS vin_codes
FROM (${accepted_entries}) GROUP BY vin, frs
