"""DuckDB reference queries for the `jobs` output columns that can be expressed in plain SQL."""

from string import ascii_lowercase, ascii_uppercase

from tickertone.llm.rows import WORD_PATTERN

# Water-filling: assuming the first n sources are capped, compute the level at which the others
# absorb the remaining budget. The actual level is the maximum over all n.
SOURCE_TARGETS = f"""
    WITH sized AS (
        SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}')) AS size
        FROM documents),
    sources AS (
        SELECT source, sum(size)::BIGINT AS source_size,
               [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
        FROM sized GROUP BY source),
    levels AS (
        SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER filling - source_size))
               / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS level
        FROM sources WINDOW filling AS (ORDER BY source_size / weight ROWS UNBOUNDED PRECEDING))
    SELECT doc_id, size, source_size,
           least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
    FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source"""

UNIGRAM_SCORES = f"""
    WITH lowered AS (
        SELECT doc_id,
               translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS text,
               xor(list_reduce(
                   flatten([[ascii(digit)::BIGINT, 0, 0, 0, 0, 0, 0, 0]
                            FOR digit IN string_split(doc_id::VARCHAR, '')]),
                   lambda crc, byte: xor(xor(crc, byte) >> 1,
                                         (xor(crc, byte) & 1) * {0xEDB88320}),
                   {0xFFFFFFFF}), {0xFFFFFFFF}) % 10 = 0 AS held_out
        FROM documents),
    tokens AS (
        SELECT doc_id, held_out, unnest(regexp_extract_all(text, '{WORD_PATTERN}') || ['']) AS token
        FROM lowered),
    counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
           sum(log10((coalesce(seen, 0) + 0.1e0) / (train_tokens + 0.1e0 * (kinds + 1))))
               AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals
    GROUP BY doc_id, held_out, train_tokens"""

HIGHEST_INNER_PRODUCTS = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS whole FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scores AS (
        SELECT query.vec_id AS query_id, other.vec_id,
               list_dot_product(query.whole, other.whole)::BIGINT AS score
        FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
        WHERE query.vec_id % 20 = 0)
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
           vec_id, score
    FROM scores QUALIFY rank <= 20"""
