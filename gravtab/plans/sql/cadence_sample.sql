WITH RECURSIVE ts AS (
  SELECT run_id, t, row_number() OVER (PARTITION BY run_id ORDER BY t) - 1 AS s
  FROM (SELECT DISTINCT run_id, t FROM states WHERE t IS NOT NULL)
), walk AS (
  SELECT run_id, s, t, t + 0.1 AS nxt, 0 AS kept, false AS keep FROM ts WHERE s = 0
  UNION ALL
  SELECT w.run_id, ts.s, ts.t,
         CASE WHEN w.nxt <= ts.t THEN w.nxt + 0.1 ELSE w.nxt END,
         w.kept + CASE WHEN w.nxt <= ts.t THEN 1 ELSE 0 END,
         w.nxt <= ts.t
  FROM walk w JOIN ts ON ts.run_id = w.run_id AND ts.s = w.s + 1
)
SELECT run_id, t, CAST(kept AS BIGINT) AS seq FROM walk WHERE keep
