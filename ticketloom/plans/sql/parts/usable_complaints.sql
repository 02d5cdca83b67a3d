SELECT DISTINCT complaint_id AS id, ${program} AS program, embedding, summary, reported_at,
    ${vehicle} AS vin
FROM complaints WHERE ${usable}
