WITH paced AS (
    SELECT *, epoch_us(reported_at) - epoch_us(lag(reported_at) OVER visits) AS pause
    FROM (SELECT DISTINCT complaint_id, ${vehicle} AS vin, reported_at FROM complaints)
    WHERE vin IS NOT NULL AND reported_at IS NOT NULL
    WINDOW visits AS (PARTITION BY vin ORDER BY reported_at)),
numbered AS (
    SELECT *, count(*) FILTER (pause > 168 * 3600e6) OVER (PARTITION BY vin ORDER BY reported_at)
        AS episode
    FROM paced)
SELECT vin, min(reported_at) AS started_at, max(reported_at) AS ended_at, count(*) AS complaints
FROM numbered GROUP BY vin, episode HAVING count(*) > 1
