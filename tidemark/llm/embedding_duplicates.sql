-- Each vector's links at a cosine of 0.93 or more within its label, and the smallest id that they reach.
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
),
pairs AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other_id, a.vector, b.vector AS other_vector
    FROM usable a
    JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector) AND a.vec_id != b.vec_id
),
links AS MATERIALIZED (
    SELECT vec_id, other_id FROM pairs WHERE list_cosine_similarity(vector, other_vector) >= 0.93
),
reached AS (
    SELECT vec_id, vec_id AS other_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other_id FROM reached JOIN links ON links.vec_id = reached.other_id
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other_id) AS component_id,
    vec_id = min(other_id) AS kept
FROM reached
GROUP BY vec_id
