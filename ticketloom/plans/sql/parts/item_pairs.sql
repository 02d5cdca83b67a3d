SELECT a.id AS a, b.id AS b, ${similarity} AS similarity
FROM items AS a JOIN items AS b ON a.program IS NOT DISTINCT FROM b.program AND a.id <> b.id
