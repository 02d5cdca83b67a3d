WITH tickets AS MATERIALIZED (${fetched_tickets}), ${matching},
typed AS (SELECT vin, count(*) AS records FROM vins ANTI JOIN allowed USING (vin) GROUP BY vin)
SELECT vin, listed_vin, records, (count(*) OVER (PARTITION BY vin))::INT AS candidates
FROM typed, (SELECT DISTINCT vin AS listed_vin FROM allowed)
WHERE levenshtein(vin, listed_vin) <= 4 AND list_bool_or(list_transform(
    range(length(vin) + 1),
    lambda i: left(vin, i) = left(listed_vin, i) AND (
        substr(vin, i + 2) IN (substr(listed_vin, i + 1), substr(listed_vin, i + 2))
        OR substr(vin, i + 1) = substr(listed_vin, i + 2))))
