WITH b AS (
  SELECT * FROM states_g WHERE x + y + z + vx + vy + vz + m IS NOT NULL
), p AS (
  SELECT a.run_id, a.t, a.id, o.id AS id_other, a.g * (a.m + o.m) AS gm,
         sqrt((a.x - o.x)**2 + (a.y - o.y)**2 + (a.z - o.z)**2) AS d,
         ((a.vx - o.vx)**2 + (a.vy - o.vy)**2 + (a.vz - o.vz)**2) AS v2,
         (a.x - o.x) * (a.vx - o.vx) + (a.y - o.y) * (a.vy - o.vy) + (a.z - o.z) * (a.vz - o.vz) AS rv
  FROM b a JOIN b o ON a.run_id = o.run_id AND a.t = o.t AND a.id <> o.id
), e AS (
  SELECT *, v2 / 2 - gm / d AS eps, d * d * v2 - rv * rv AS h2 FROM p WHERE d > 0
), r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, t, id ORDER BY eps, id_other) AS place FROM e
), c AS (SELECT * FROM r WHERE place = 1 AND eps < 0),
q AS (
  SELECT c.*, -c.gm / (2 * c.eps) AS a, sqrt(greatest(0, 1 + 2 * c.eps * c.h2 / c.gm**2)) AS ecc
  FROM c JOIN c o ON c.run_id = o.run_id AND c.t = o.t AND c.id = o.id_other AND c.id_other = o.id
  WHERE c.id < c.id_other
)
SELECT run_id, t, id, id_other, eps, a, a * (1 - ecc) AS r_min, a * (1 + ecc) AS r_max FROM q
