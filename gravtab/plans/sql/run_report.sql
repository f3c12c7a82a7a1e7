WITH cov AS (
  SELECT run_id, count(DISTINCT t) AS n_snapshots, max(t) AS t_last FROM states GROUP BY run_id
), f AS (
  SELECT s.run_id, s.id FROM states s JOIN (SELECT run_id, min(t) AS t FROM states GROUP BY run_id) m
    ON s.run_id = m.run_id AND s.t = m.t
), e AS (SELECT run_id, count(*) AS n_expected FROM f GROUP BY run_id),
p AS (
  SELECT s.run_id, s.t,
         count(*) FILTER (WHERE f.id IS NOT NULL AND s.x IS NOT NULL AND s.y IS NOT NULL AND s.z IS NOT NULL
                          AND s.vx IS NOT NULL AND s.vy IS NOT NULL AND s.vz IS NOT NULL AND s.m IS NOT NULL) AS n_full
  FROM states s LEFT JOIN f ON f.run_id = s.run_id AND f.id = s.id
  GROUP BY s.run_id, s.t
), resume AS (
  SELECT p.run_id, max(p.t) AS resume_t FROM p JOIN e ON e.run_id = p.run_id
  WHERE p.n_full = e.n_expected GROUP BY p.run_id
), d0 AS (
  SELECT run_id, (min({'t': t, 'e': e})).e AS e0 FROM diag_entries GROUP BY run_id
), dr AS (
  SELECT d.run_id, max(abs(CASE WHEN d0.e0 <> 0 THEN (d.e - d0.e0) / d0.e0 END)) AS max_abs_de
  FROM diag_entries d JOIN d0 ON d0.run_id = d.run_id GROUP BY d.run_id
), b AS (
  SELECT * FROM states WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL AND m IS NOT NULL
), c AS (
  SELECT run_id, t,
         CASE WHEN sum(m) <> 0 THEN sum(m * x) / sum(m) END AS cx,
         CASE WHEN sum(m) <> 0 THEN sum(m * y) / sum(m) END AS cy,
         CASE WHEN sum(m) <> 0 THEN sum(m * z) / sum(m) END AS cz
  FROM b GROUP BY run_id, t
), dd AS (
  SELECT b.run_id, b.t, b.id, b.m,
         sqrt((b.x - c.cx) * (b.x - c.cx) + (b.y - c.cy) * (b.y - c.cy) + (b.z - c.cz) * (b.z - c.cz)) AS d
  FROM b JOIN c ON b.run_id = c.run_id AND b.t = c.t
), rr AS (
  SELECT *, sum(CAST(m AS DECIMAL(24,18))) OVER (PARTITION BY run_id, t ORDER BY d, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM dd
), mx AS (SELECT *, max(running) OVER (PARTITION BY run_id, t) AS top FROM rr),
rh AS (
  SELECT run_id, t, min(CASE WHEN d IS NOT NULL AND running * 10 >= top * 5 THEN d END) AS r_h
  FROM mx GROUP BY run_id, t
), ends AS (
  SELECT run_id, (min({'t': t, 'r': r_h})).r AS r_h_first, (max({'t': t, 'r': r_h})).r AS r_h_last
  FROM rh GROUP BY run_id
)
SELECT runs.run_id,
       regexp_replace(
         regexp_replace(
           regexp_replace(run_name, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\p{Zl}\p{Zp}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\p{Zl}\p{Zp}]+\z', '', 'g'),
           '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\p{Zl}\p{Zp}]', '_', 'g'),
         '[^\p{L}\p{N}_]', '', 'g') || '-' || app_id AS label,
       runs.method, runs.dt, coalesce(cov.n_snapshots, 0)::BIGINT AS n_snapshots, cov.t_last,
       resume.resume_t, dr.max_abs_de, ends.r_h_first, ends.r_h_last
FROM runs
LEFT JOIN cov ON cov.run_id = runs.run_id
LEFT JOIN resume ON resume.run_id = runs.run_id
LEFT JOIN dr ON dr.run_id = runs.run_id
LEFT JOIN ends ON ends.run_id = runs.run_id
