WITH f AS (
  SELECT run_id, (min({'t': t, 'e': e})).e AS e0 FROM diag_entries GROUP BY run_id
), d AS (
  SELECT d.run_id, d.t, CASE WHEN f.e0 <> 0 THEN (d.e - f.e0) / f.e0 END AS de
  FROM diag_entries d JOIN f ON f.run_id = d.run_id
), s AS (
  SELECT d.run_id, r.method, r.dt, max(abs(de)) AS max_abs_de
  FROM d LEFT JOIN runs r ON r.run_id = d.run_id GROUP BY d.run_id, r.method, r.dt
)
SELECT method, count(*) AS n_runs,
       CASE WHEN count(DISTINCT dt) >= 2 THEN regr_slope(log10(max_abs_de), log10(dt)) END AS slope
FROM s WHERE max_abs_de > 0 AND method IS NOT NULL AND dt > 0
GROUP BY method
