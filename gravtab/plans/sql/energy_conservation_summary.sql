WITH f AS (
  SELECT run_id, (min({'t': t, 'e': e})).e AS e0 FROM diag_entries GROUP BY run_id
), d AS (
  SELECT d.run_id, d.t, CASE WHEN f.e0 <> 0 THEN (d.e - f.e0) / f.e0 END AS de
  FROM diag_entries d JOIN f ON f.run_id = d.run_id
), s AS (
  SELECT run_id, count(*) AS n_entries, max(t) AS t_last, (max({'t': t, 'de': de})).de AS de_last,
         max(abs(de)) AS max_abs_de
  FROM d GROUP BY run_id
)
SELECT s.run_id, r.method, r.dt, s.n_entries, s.t_last, s.de_last, s.max_abs_de
FROM s LEFT JOIN runs r ON r.run_id = s.run_id
