WITH f AS (
  SELECT DISTINCT s.run_id, s.id FROM states s JOIN (SELECT run_id, min(t) AS t FROM states GROUP BY run_id) m
    ON s.run_id = m.run_id AND s.t = m.t
), r AS (
  SELECT DISTINCT runs.run_id, b.id FROM runs JOIN merged_bodies b ON b.cluster_id = runs.cluster_id
), j AS (
  SELECT coalesce(f.run_id, r.run_id) AS run_id, f.id AS l, r.id AS rr
  FROM f FULL JOIN r ON f.run_id = r.run_id AND f.id = r.id
), c AS (
  SELECT run_id, count(l) AS n_left, count(rr) AS n_right,
         count(*) FILTER (WHERE rr IS NULL) AS n_only_left, count(*) FILTER (WHERE l IS NULL) AS n_only_right,
         count(*) FILTER (WHERE l IS NOT NULL AND rr IS NOT NULL) AS n_matched
  FROM j GROUP BY run_id
)
SELECT runs.run_id, coalesce(n_left, 0)::BIGINT AS n_left, coalesce(n_right, 0)::BIGINT AS n_right,
       coalesce(n_only_left, 0)::BIGINT AS n_only_left, coalesce(n_only_right, 0)::BIGINT AS n_only_right,
       coalesce(n_matched, 0)::BIGINT AS n_matched
FROM runs LEFT JOIN c ON c.run_id = runs.run_id
