WITH f AS (
  SELECT run_id, (min({'t': t, 'e': e})).e AS e0 FROM diag_entries GROUP BY run_id
), d AS (
  SELECT d.run_id, d.t, abs((d.e - f.e0) / f.e0) AS abs_de
  FROM diag_entries d JOIN f ON f.run_id = d.run_id WHERE f.e0 <> 0 AND d.e IS NOT NULL AND d.t > 0
), r AS (
  SELECT run_id, cluster_id, g, method, dt,
         CASE method WHEN 'rk4' THEN 4 WHEN 'eul2' THEN 2 ELSE 1 END / dt AS cost,
         (SELECT max(t) FROM d WHERE d.run_id = runs.run_id) AS t_reached
  FROM runs WHERE dt > 0 AND method IN ('eul1', 'eul2', 'rk4', 'vlf')
), c AS (
  SELECT *, (SELECT min(t_reached) FROM r o WHERE o.cluster_id = r.cluster_id AND o.g = r.g) AS t_common
  FROM r WHERE t_reached IS NOT NULL
), e AS (
  SELECT *, (SELECT max(abs_de) FROM d WHERE d.run_id = c.run_id AND d.t <= c.t_common) AS err FROM c
)
SELECT run_id, cluster_id, g, method, dt, t_common, err, cost,
       CASE WHEN err IS NOT NULL THEN NOT EXISTS (
         SELECT 1 FROM e o WHERE o.cluster_id = e.cluster_id AND o.g = e.g AND o.err <= e.err AND o.cost <= e.cost
           AND (o.err < e.err OR o.cost < e.cost)) END AS best
FROM e
