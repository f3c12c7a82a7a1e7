WITH f AS (
  SELECT run_id, (min({'t': t, 'e': e})).e AS e0 FROM snapshot_energy GROUP BY run_id
)
SELECT s.run_id, s.t, s.e, f.e0, CASE WHEN f.e0 <> 0 THEN (s.e - f.e0) / f.e0 END AS de, s.n_bodies
FROM snapshot_energy s JOIN f ON f.run_id = s.run_id
