WITH f AS (
  SELECT run_id, (min({'t': t, 'n': n_bodies})).n AS n0 FROM snapshot_energy GROUP BY run_id
)
SELECT d.run_id, d.t, d.e AS e_logged, s.e AS e_snap,
       CASE WHEN s.e <> 0 AND d.e IS NOT NULL THEN abs(d.e - s.e) / abs(s.e) END AS rel_diff,
       s.n_bodies = f.n0 AS complete
FROM diag_entries d
JOIN snapshot_energy s ON s.run_id = d.run_id AND s.t = d.t
JOIN f ON f.run_id = d.run_id
