WITH checked AS (
    SELECT vector_row, v.source_row, [
        CASE WHEN i.source_row IS NULL THEN 'bad_source_row' END,
        CASE WHEN count(v.source_row) OVER (PARTITION BY v.source_row) > 1
             THEN 'repeated_source_row' END,
        CASE WHEN len(embedding) IS DISTINCT FROM 64 THEN 'bad_shape' END,
        CASE WHEN len(list_filter(embedding, lambda x: isfinite(x))) < len(embedding)
             THEN 'not_finite' END,
        CASE WHEN len(list_filter(embedding, lambda x: x = 0)) = nullif(len(embedding), 0)
             THEN 'zero_vector' END,
        CASE WHEN i.source_row IS NOT NULL AND coalesce(i.issue_key, '') <> coalesce(v.issue_key, '')
             THEN 'stale_key' END,
        CASE WHEN i.source_row IS NOT NULL AND trim(coalesce(i.issue_key, ''), ${space}) = ''
             THEN 'empty_key' END] AS faults
    FROM issue_vectors AS v LEFT JOIN issue_rows AS i ON i.source_row = v.source_row)
FROM (SELECT vector_row, unnest(faults) AS fault, source_row FROM checked) WHERE fault IS NOT NULL
