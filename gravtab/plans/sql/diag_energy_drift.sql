WITH f AS (
  SELECT run_id, (min({'t': t, 'e': e})).e AS e0 FROM diag_entries GROUP BY run_id
)
SELECT d.run_id, d.t, d.e, f.e0, CASE WHEN f.e0 <> 0 THEN (d.e - f.e0) / f.e0 END AS de
FROM diag_entries d JOIN f ON f.run_id = d.run_id
