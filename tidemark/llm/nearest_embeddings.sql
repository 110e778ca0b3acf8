-- For every fiftieth vector, the ten vectors that differ from it in the fewest signs.
WITH codes AS (
    SELECT vec_id, list_resize(list_transform(embedding, lambda x: x > 0), (len(embedding) + 7) // 8 * 8, false) AS bits
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
),
distances AS (
    SELECT
        q.vec_id AS query_id,
        c.vec_id AS neighbor_id,
        len(list_filter(list_zip(q.bits, c.bits), lambda pair: pair[1] != pair[2]))::INT AS distance
    FROM codes q
    JOIN codes c ON len(q.bits) = len(c.bits)
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id))::INT AS rank, neighbor_id, distance
FROM distances
QUALIFY rank <= 10
