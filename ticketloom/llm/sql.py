"""DuckDB reference queries for some of the reports, over views named after the stored tables.

The jobs never run these queries. The tests use them to validate the jobs' output.
"""

_LOWERCASE_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_LOWERCASE_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_LOWERCASE_WORDS} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, unnest(list_transform(range(len(words) - size + 1),
        lambda i: array_to_string(words[i + 1 : i + size], ' '))) AS phrase
    FROM items WHERE size > 0),
places AS (
    SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS start,
        unnest(list_transform(range(len(words) - size + 1),
            lambda i: array_to_string(words[i + 1 : i + size], ' '))) AS phrase
    FROM docs, (SELECT DISTINCT size FROM windows)),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
    FROM places JOIN windows USING (size, phrase)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list_distinct(list(item))) AS items
    FROM hit_words GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
    coalesce(len(hits.items), 0) AS n_items,
    sha256(coalesce(array_to_string(hits.items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

REPEATED_WORDS = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(len(words) - 12)) AS start,
        unnest(list_transform(range(len(words) - 12),
            lambda i: array_to_string(words[i + 1 : i + 13], ' '))) AS phrase
    FROM docs),
later AS (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
removed AS (SELECT doc_id, unnest(range(start, start + 13)) AS place FROM later),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM docs)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

HARD_NEGATIVES = """
WITH vectors AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE label IS NOT NULL
        AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scores AS MATERIALIZED (
    SELECT a.vec_id AS anchor_id, b.vec_id AS id, a.label = b.label AS alike,
        list_inner_product(a.vector, b.vector)::BIGINT AS score
    FROM vectors AS a JOIN vectors AS b ON a.vec_id % 100 = 0 AND a.vec_id <> b.vec_id),
positives AS (
    FROM scores WHERE alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, id) <= 5)
SELECT anchor_id, p.id AS positive_id,
    (row_number() OVER (PARTITION BY anchor_id, p.id ORDER BY n.score DESC, n.id))::INT AS rank,
    n.id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives AS p JOIN scores AS n USING (anchor_id)
WHERE NOT n.alike AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score
QUALIFY rank <= 10
"""

# Bitwise CRC-32 using the reversed polynomial, least significant bit of each byte first.
_CRC32 = f"""xor({2**32 - 1}, list_reduce(
    list_transform(range(8 * strlen(word)),
        lambda i: get_bit(encode(word)::BIT, xor(i, 7)::INT)::BIGINT),
    lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * {0xEDB88320}), {2**32 - 1}))"""

IMPORTANCE_RANKS = f"""
WITH uses AS (
    SELECT doc_id, false AS wanted, unnest({_LOWERCASE_WORDS}) AS word FROM documents
    UNION ALL SELECT NULL, true, unnest({_LOWERCASE_WORDS}) FROM benchmark),
hashed AS (SELECT word, {_CRC32} % 10000 AS bucket FROM (SELECT DISTINCT word FROM uses)),
features AS (FROM uses JOIN hashed USING (word)),
counts AS (
    SELECT bucket, count_if(NOT wanted)::DOUBLE AS s, count_if(wanted)::DOUBLE AS t
    FROM features GROUP BY bucket),
gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts),
weights AS (
    SELECT doc_id, count(gain) AS n_features,
        coalesce(floor(sum(gain) / count(gain)), 0)::BIGINT AS weight,
        (('0x' || left(sha256('2024:' || doc_id), 8))::BIGINT + 0.5::DOUBLE) / {2**32} AS uniform
    FROM documents LEFT JOIN (FROM features JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id),
scores AS (SELECT *, weight + floor(-1000 * ln(-ln(uniform)))::BIGINT AS score FROM weights),
drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scores WHERE n_features >= 20 QUALIFY rank <= 10 * count(*) OVER () // 100)
SELECT doc_id, n_features, weight, score, rank FROM scores LEFT JOIN drawn USING (doc_id)
"""
