-- Complete linkage along `links`: at each step, clusters that are each other's best choice merge.
WITH RECURSIVE state(id, cluster_id, was, height, step) AS (
    SELECT id, id, id, NULL::DOUBLE, 0 FROM items
    UNION ALL (
        WITH sized AS (SELECT *, count(*) OVER (PARTITION BY cluster_id) AS size FROM state),
        best AS (
            SELECT x.cluster_id AS chooser, y.cluster_id AS chosen, min(similarity) AS height
            FROM links JOIN sized AS x ON x.id = a JOIN sized AS y ON y.id = b
            WHERE x.cluster_id <> y.cluster_id
            GROUP BY chooser, chosen
            HAVING count(*) = any_value(x.size * y.size)
            QUALIFY row_number() OVER (
                PARTITION BY chooser ORDER BY min(similarity) DESC, chosen) = 1),
        mutual AS (
            SELECT x.* FROM best AS x JOIN best AS y ON x.chooser = y.chosen AND x.chosen = y.chooser
            WHERE x.chosen < x.chooser)
        SELECT id, coalesce(chosen, cluster_id), cluster_id, mutual.height, step + 1
        FROM state LEFT JOIN mutual ON chooser = cluster_id
        WHERE EXISTS (FROM mutual)))
FROM state
