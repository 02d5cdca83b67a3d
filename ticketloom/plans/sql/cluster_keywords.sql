WITH ${clustered_issues},
uses AS (
    SELECT *, count(*) OVER (PARTITION BY program, word) AS users
    FROM (SELECT *, count(*) OVER (PARTITION BY program) AS issues FROM labels),
        unnest(list_distinct(regexp_extract_all(lower(summary), '[\p{L}\p{M}\p{N}]+'))) AS u(word)),
scored AS (
    SELECT cluster_id, word, count(*)::INT AS members,
        round(count(*) * ln(issues / users), 9) AS score
    FROM uses WHERE size > 1 GROUP BY cluster_id, word, issues, users)
SELECT cluster_id,
    (row_number() OVER (PARTITION BY cluster_id ORDER BY score DESC, word))::INT AS word_rank,
    word, members, score
FROM scored QUALIFY word_rank <= 3
