WITH items AS MATERIALIZED (${aligned_issues})
SELECT percent::INT AS threshold_pct, count(*) FILTER (similarity > percent / 100) AS flagged,
    count(*) FILTER (similarity > percent / 100 AND verdict) AS confirmed,
    count(*) FILTER (verdict) - confirmed AS missed,
    confirmed / nullif(flagged, 0) AS pair_precision,
    confirmed / nullif(confirmed + missed, 0) AS pair_recall
FROM range(50, 100) AS levels(percent) LEFT JOIN (${judged_pairs}) ON true GROUP BY percent
