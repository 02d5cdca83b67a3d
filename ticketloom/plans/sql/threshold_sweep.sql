WITH levels AS (SELECT unnest([80, 85, 90, 95]) AS threshold_pct),
merges AS MATERIALIZED (FROM (${merge_tree}) JOIN levels ON similarity > threshold_pct / 100)
SELECT program, threshold_pct,
    count(DISTINCT kept_id) FILTER (absorbed IS NULL) AS clusters,
    count(merged_id) + clusters AS clustered_issues, coalesce(max(size), 0) AS largest
FROM (SELECT DISTINCT program FROM (${aligned_issues})) CROSS JOIN levels
LEFT JOIN merges USING (program, threshold_pct)
LEFT JOIN (SELECT threshold_pct, merged_id AS kept_id, true AS absorbed FROM merges)
    USING (threshold_pct, kept_id)
GROUP BY program, threshold_pct
