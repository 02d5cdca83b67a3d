items AS MATERIALIZED (${aligned_issues}),
links AS MATERIALIZED (FROM (${item_pairs}) WHERE similarity > 0.85),
labels AS MATERIALIZED (${linkage_labels}),
members AS (FROM labels WHERE size > 1)
