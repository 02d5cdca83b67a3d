WITH keyed AS (FROM items QUALIFY id = min(id) OVER (PARTITION BY key)),
verdicts AS (
    SELECT list_sort([trim(key_a, ${space}), trim(key_b, ${space})]) AS keys,
        arg_max(is_duplicate, (reviewed_at, review_id)) AS verdict
    FROM duplicate_reviews WHERE is_duplicate IS NOT NULL GROUP BY keys)
SELECT a.id AS a, b.id AS b, verdict, ${similarity} AS similarity
FROM verdicts JOIN keyed AS a ON a.key = keys[1] JOIN keyed AS b ON b.key = keys[2]
WHERE a.id <> b.id
