WITH entries AS MATERIALIZED (${accepted_entries}),
series AS (
    SELECT *, lag(file_id) OVER (PARTITION BY team ORDER BY listed_on, file_id) AS previous_file_id
    FROM (SELECT DISTINCT file_id, team, listed_on FROM entries))
SELECT s.file_id, vin, frs, s.team, s.listed_on, previous_file_id,
    if(min(e.file_id) = s.file_id, 'added', 'dropped') AS change
FROM series AS s JOIN entries AS e ON e.file_id IN (s.file_id, previous_file_id)
WHERE previous_file_id IS NOT NULL
GROUP BY s.file_id, vin, frs, s.team, s.listed_on, previous_file_id HAVING count(*) = 1
