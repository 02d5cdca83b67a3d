-- The smallest id connected to each end of `links`, which holds both directions.
WITH RECURSIVE reached(id, other) AS (
    SELECT a, a FROM links
    UNION
    SELECT b, other FROM reached JOIN links ON a = id WHERE other < b)
SELECT id, min(other) AS group_id FROM reached GROUP BY id
