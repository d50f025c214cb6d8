"""Independent DuckDB reference queries for the reports that can be expressed in SQL."""

SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM split
), passages AS (
    SELECT *, if(place + 50 <= n_words, md5(string_agg(word, ' ') OVER ahead), NULL) AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word, bool_or(coalesce(holder < doc_id, false)) OVER behind AS is_removed
    FROM passages
    LEFT JOIN (SELECT passage, min(doc_id) AS holder FROM passages GROUP BY passage) USING (passage)
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

_QUANTIZED_VECTORS_SQL = """
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS v
    FROM embeddings
    WHERE list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))
"""

_NEAREST_CENTROIDS_SQL = """
    SELECT vec_id, label, part, point, entry,
           list_sum(list_transform(point, lambda x, i: (x - centre[i]) * (x - centre[i]))) AS error
    FROM points JOIN {codebooks} USING (part)
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY error, entry) = 1
"""

_UPDATE_CENTROIDS_SQL = """
    SELECT part, entry, coalesce(mean, centre) AS centre
    FROM {codebooks} LEFT JOIN (
        SELECT part, entry, list(component ORDER BY place) AS mean
        FROM (
            SELECT part, entry, place, floor(sum(point[place]) / count(*))::BIGINT AS component
            FROM (SELECT *, generate_subscripts(point, 1) AS place FROM {assigned})
            GROUP BY ALL)
        GROUP BY ALL
    ) USING (part, entry)
"""

COMPRESSED_VECTORS_SQL = f"""
WITH grid AS ({_QUANTIZED_VECTORS_SQL}),
points AS (
    SELECT vec_id, label, part, v[part * len(v) // 16 + 1 : (part + 1) * len(v) // 16] AS point
    FROM grid, range(16) AS parts(part)
), seeds AS (
    SELECT part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS entry, point AS centre
    FROM points QUALIFY entry < 64
), first_choice AS ({_NEAREST_CENTROIDS_SQL.format(codebooks="seeds")}),
moved_once AS ({_UPDATE_CENTROIDS_SQL.format(codebooks="seeds", assigned="first_choice")}),
second_choice AS ({_NEAREST_CENTROIDS_SQL.format(codebooks="moved_once")}),
moved_twice AS ({_UPDATE_CENTROIDS_SQL.format(codebooks="moved_once", assigned="second_choice")}),
codes AS (
    SELECT vec_id, label, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
           sum(error)::BIGINT AS error
    FROM ({_NEAREST_CENTROIDS_SQL.format(codebooks="moved_twice")}) GROUP BY ALL
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(array_to_string(centre, ','), ',' ORDER BY part, entry))
        FROM moved_twice) AS codebooks_sha256
FROM codes
"""

TRAINING_TRIPLETS_SQL = f"""
WITH grid AS ({_QUANTIZED_VECTORS_SQL} AND label IS NOT NULL),
scored AS (
    SELECT a.vec_id AS anchor_id, c.vec_id, a.label = c.label AS is_alike,
           list_inner_product(a.v::DOUBLE[], c.v::DOUBLE[])::BIGINT AS score
    FROM grid AS a JOIN grid AS c ON a.vec_id % 100 = 0 AND a.vec_id <> c.vec_id
), positives AS (
    FROM scored WHERE is_alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
       (row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INT
           AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives AS p JOIN scored AS n USING (anchor_id)
WHERE NOT n.is_alike AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score
QUALIFY rank <= 10
"""
