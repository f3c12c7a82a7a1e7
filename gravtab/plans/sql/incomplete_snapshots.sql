WITH f AS (
  SELECT s.run_id, s.id FROM states s JOIN (SELECT run_id, min(t) AS t FROM states GROUP BY run_id) m
    ON s.run_id = m.run_id AND s.t = m.t
), e AS (SELECT run_id, count(*) AS n_expected FROM f GROUP BY run_id),
p AS (
  SELECT s.run_id, s.t, count(*) AS n_present, count(f.id) AS n_in
  FROM states s LEFT JOIN f ON f.run_id = s.run_id AND f.id = s.id
  GROUP BY s.run_id, s.t
)
SELECT p.run_id, p.t, p.n_present, e.n_expected, e.n_expected - p.n_in AS n_missing, p.n_present - p.n_in AS n_extra
FROM p JOIN e ON e.run_id = p.run_id
WHERE p.n_present < e.n_expected OR p.n_present - p.n_in > 0
