SELECT id AS source_row, key AS issue_key, program,
    list_transform(wide, lambda x: x / sqrt(list_inner_product(wide, wide))) AS embedding
FROM (SELECT *, embedding::DOUBLE[] AS wide FROM (${aligned_issues}))
