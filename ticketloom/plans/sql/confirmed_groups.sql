WITH items AS MATERIALIZED (${aligned_issues}),
links AS MATERIALIZED (
    SELECT unnest([pair.a, pair.b]) AS a, unnest([pair.b, pair.a]) AS b
    FROM (${judged_pairs}) AS pair WHERE verdict),
members AS MATERIALIZED (FROM (${connected}) JOIN items USING (id))
SELECT group_id AS master_row, arg_min(a.key, a.id) AS master_key,
    count(DISTINCT a.id)::INT AS size, count(DISTINCT a.program)::INT AS programs,
    min(${similarity}) AS min_similarity,
    programs = 1 AND min_similarity + 0.000001 >= 0.85 AS passes
FROM members AS a JOIN members AS b USING (group_id) GROUP BY group_id
