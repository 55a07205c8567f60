-- The training triples of `labelled`, which the including query supplies, by scoring every pair.
WITH vectors AS (
    SELECT vec_id AS id, label, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM labelled
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT
        a.id AS anchor_id, r.id, a.label = r.label AS is_alike,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(a.vector, r.vector)]), 0)::BIGINT AS score
    FROM vectors a JOIN vectors r ON r.id <> a.id
    WHERE a.id % 50 = 0
), positives AS (
    FROM scored WHERE is_alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, id) <= 5
)
SELECT
    p.anchor_id, p.id AS positive_id,
    row_number() OVER (PARTITION BY p.anchor_id, p.id ORDER BY n.score DESC, n.id)::INTEGER AS rank,
    n.id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n ON n.anchor_id = p.anchor_id
WHERE NOT n.is_alike AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score
QUALIFY rank <= 3
