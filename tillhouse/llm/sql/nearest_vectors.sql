-- The five highest integer inner products of each vector whose id is divisible by 50.
WITH components AS (
  SELECT vec_id, unnest(embedding)::DOUBLE AS x, unnest(range(len(embedding))) AS place FROM embeddings
), whole AS (
  SELECT vec_id, place, floor(256 * x)::BIGINT AS x
  FROM (FROM components QUALIFY bool_and(coalesce(isfinite(x), false)) OVER (PARTITION BY vec_id))
), products AS (
  SELECT asking.vec_id AS query_id, asked.vec_id, sum(asking.x * asked.x)::BIGINT AS score
  FROM whole asking JOIN whole asked USING (place)
  WHERE asking.vec_id % 50 = 0 AND asking.vec_id <> asked.vec_id
  GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM products QUALIFY rank <= 5
