WITH d AS (
  SELECT cluster_id, id, x, y, z, vx, vy, vz, m, count(*) AS c
  FROM cluster_bodies GROUP BY ALL
), i AS (
  SELECT cluster_id, id, sum(c) AS rows_, count(*) AS distinct_,
         max(x) IS NULL OR max(y) IS NULL OR max(z) IS NULL OR max(vx) IS NULL
           OR max(vy) IS NULL OR max(vz) IS NULL OR max(m) IS NULL AS unusable
  FROM d GROUP BY cluster_id, id
), k AS (
  SELECT cluster_id, sum(rows_) AS n_rows, count(*) AS n_ids, sum(rows_) - sum(distinct_) AS n_exact_repeats,
         count(*) FILTER (WHERE distinct_ > 1) AS n_conflicting, count(*) FILTER (WHERE unusable) AS n_unusable
  FROM i GROUP BY cluster_id
)
SELECT c.cluster_id, c.n_bodies AS n_declared,
       coalesce(k.n_rows, 0)::BIGINT AS n_rows, coalesce(k.n_ids, 0)::BIGINT AS n_ids,
       coalesce(k.n_exact_repeats, 0)::BIGINT AS n_exact_repeats,
       coalesce(k.n_conflicting, 0)::BIGINT AS n_conflicting, coalesce(k.n_unusable, 0)::BIGINT AS n_unusable,
       coalesce(k.n_ids, 0) = c.n_bodies AS size_ok
FROM clusters c LEFT JOIN k ON k.cluster_id = c.cluster_id
