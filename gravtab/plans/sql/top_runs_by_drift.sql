WITH f AS (
  SELECT run_id, (min({'t': t, 'e': e})).e AS e0 FROM diag_entries GROUP BY run_id
), d AS (
  SELECT d.run_id, d.t, CASE WHEN f.e0 <> 0 THEN (d.e - f.e0) / f.e0 END AS de
  FROM diag_entries d JOIN f ON f.run_id = d.run_id
), s AS (
  SELECT run_id, max(abs(de)) AS max_abs_de FROM d GROUP BY run_id
), r AS (
  SELECT row_number() OVER (ORDER BY s.max_abs_de DESC, s.run_id) AS rank, s.run_id, runs.method, runs.dt, s.max_abs_de
  FROM s LEFT JOIN runs ON runs.run_id = s.run_id WHERE s.max_abs_de IS NOT NULL
)
SELECT CAST(rank AS INTEGER) AS rank, run_id, method, dt, max_abs_de FROM r WHERE rank <= 20
