WITH usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), pairs AS (
    SELECT q.vec_id AS query_id, n.vec_id AS neighbor_id,
           list_sum([(p[1] - p[2]) ** 2 FOR p IN list_zip(q.v, n.v)]) AS distance
    FROM usable AS q
    JOIN usable AS n ON q.vec_id <> n.vec_id AND (q.label IS NULL OR q.label = n.label)
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id))::INT AS position,
       neighbor_id, distance
FROM pairs QUALIFY position <= 15
