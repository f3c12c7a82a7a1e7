SELECT * FROM (
SELECT * FROM (WITH sys AS (
  SELECT s.run_id, s.t, s.id, s.x, s.y, s.z, s.vx, s.vy, s.vz, s.m, r.g, r.dt, r.method
  FROM states s JOIN runs r ON r.run_id = s.run_id
  WHERE s.x IS NOT NULL AND s.y IS NOT NULL AND s.z IS NOT NULL
    AND s.vx IS NOT NULL AND s.vy IS NOT NULL AND s.vz IS NOT NULL AND s.m IS NOT NULL AND r.method = 'eul1'
),
p_f AS (
  SELECT run_id, t, id, x AS x, y AS y, z AS z, m, g FROM sys
), f AS (
  SELECT a.run_id, a.t, a.id,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.x - o.x) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS fx,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.y - o.y) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS fy,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.z - o.z) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS fz
  FROM p_f a JOIN p_f o ON a.run_id = o.run_id AND a.t = o.t AND a.id <> o.id
  GROUP BY a.run_id, a.t, a.id
)
SELECT s.run_id, s.t, s.id, s.t + s.dt AS t_next,
       (f.fx) * s.dt * s.dt * 1.0 * 1.0 / 2 + s.vx * s.dt * 1.0 + s.x AS x,
       (f.fy) * s.dt * s.dt * 1.0 * 1.0 / 2 + s.vy * s.dt * 1.0 + s.y AS y,
       (f.fz) * s.dt * s.dt * 1.0 * 1.0 / 2 + s.vz * s.dt * 1.0 + s.z AS z,
       (f.fx) * s.dt + s.vx AS vx,
       (f.fy) * s.dt + s.vy AS vy,
       (f.fz) * s.dt + s.vz AS vz,
       s.m, s.method
FROM sys s JOIN f ON f.run_id = s.run_id AND f.t = s.t AND f.id = s.id
)
UNION ALL
SELECT * FROM (WITH sys AS (
  SELECT s.run_id, s.t, s.id, s.x, s.y, s.z, s.vx, s.vy, s.vz, s.m, r.g, r.dt, r.method
  FROM states s JOIN runs r ON r.run_id = s.run_id
  WHERE s.x IS NOT NULL AND s.y IS NOT NULL AND s.z IS NOT NULL
    AND s.vx IS NOT NULL AND s.vy IS NOT NULL AND s.vz IS NOT NULL AND s.m IS NOT NULL AND r.method = 'eul2'
),
p_f1 AS (
  SELECT run_id, t, id, x AS x, y AS y, z AS z, m, g FROM sys
), f1 AS (
  SELECT a.run_id, a.t, a.id,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.x - o.x) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS f1x,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.y - o.y) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS f1y,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.z - o.z) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS f1z
  FROM p_f1 a JOIN p_f1 o ON a.run_id = o.run_id AND a.t = o.t AND a.id <> o.id
  GROUP BY a.run_id, a.t, a.id
),
r1 AS (
  SELECT s.run_id, s.t, s.id, s.m, s.g, f1.f1x * s.dt * s.dt * 1.0 * 1.0 / 2 + s.vx * s.dt * 1.0 + s.x AS x, f1.f1y * s.dt * s.dt * 1.0 * 1.0 / 2 + s.vy * s.dt * 1.0 + s.y AS y,
         f1.f1z * s.dt * s.dt * 1.0 * 1.0 / 2 + s.vz * s.dt * 1.0 + s.z AS z
  FROM sys s JOIN f1 ON f1.run_id = s.run_id AND f1.t = s.t AND f1.id = s.id
),
p_f2 AS (
  SELECT run_id, t, id, x AS x, y AS y, z AS z, m, g FROM r1
), f2 AS (
  SELECT a.run_id, a.t, a.id,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.x - o.x) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS f2x,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.y - o.y) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS f2y,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.z - o.z) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS f2z
  FROM p_f2 a JOIN p_f2 o ON a.run_id = o.run_id AND a.t = o.t AND a.id <> o.id
  GROUP BY a.run_id, a.t, a.id
)
SELECT s.run_id, s.t, s.id, s.t + s.dt AS t_next,
       ((f1.f1x + f2.f2x) / 2) * s.dt * s.dt * 1.0 * 1.0 / 2 + s.vx * s.dt * 1.0 + s.x AS x,
       ((f1.f1y + f2.f2y) / 2) * s.dt * s.dt * 1.0 * 1.0 / 2 + s.vy * s.dt * 1.0 + s.y AS y,
       ((f1.f1z + f2.f2z) / 2) * s.dt * s.dt * 1.0 * 1.0 / 2 + s.vz * s.dt * 1.0 + s.z AS z,
       ((f1.f1x + f2.f2x) / 2) * s.dt + s.vx AS vx,
       ((f1.f1y + f2.f2y) / 2) * s.dt + s.vy AS vy,
       ((f1.f1z + f2.f2z) / 2) * s.dt + s.vz AS vz,
       s.m, s.method
FROM sys s JOIN f1 ON f1.run_id = s.run_id AND f1.t = s.t AND f1.id = s.id JOIN f2 ON f2.run_id = s.run_id AND f2.t = s.t AND f2.id = s.id
)
UNION ALL
SELECT * FROM (WITH sys AS (
  SELECT s.run_id, s.t, s.id, s.x, s.y, s.z, s.vx, s.vy, s.vz, s.m, r.g, r.dt, r.method
  FROM states s JOIN runs r ON r.run_id = s.run_id
  WHERE s.x IS NOT NULL AND s.y IS NOT NULL AND s.z IS NOT NULL
    AND s.vx IS NOT NULL AND s.vy IS NOT NULL AND s.vz IS NOT NULL AND s.m IS NOT NULL AND r.method = 'rk4'
),
p_f1 AS (
  SELECT run_id, t, id, x AS x, y AS y, z AS z, m, g FROM sys
), f1 AS (
  SELECT a.run_id, a.t, a.id,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.x - o.x) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS f1x,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.y - o.y) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS f1y,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.z - o.z) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS f1z
  FROM p_f1 a JOIN p_f1 o ON a.run_id = o.run_id AND a.t = o.t AND a.id <> o.id
  GROUP BY a.run_id, a.t, a.id
),
f1_at AS (
  SELECT s.run_id, s.t, s.id, s.m, s.g, f1.f1x * s.dt * s.dt * 0.5 * 0.5 / 2 + s.vx * s.dt * 0.5 + s.x AS x, f1.f1y * s.dt * s.dt * 0.5 * 0.5 / 2 + s.vy * s.dt * 0.5 + s.y AS y,
         f1.f1z * s.dt * s.dt * 0.5 * 0.5 / 2 + s.vz * s.dt * 0.5 + s.z AS z
  FROM sys s JOIN f1 ON f1.run_id = s.run_id AND f1.t = s.t AND f1.id = s.id
),
p_f2 AS (
  SELECT run_id, t, id, x AS x, y AS y, z AS z, m, g FROM f1_at
), f2 AS (
  SELECT a.run_id, a.t, a.id,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.x - o.x) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS f2x,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.y - o.y) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS f2y,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.z - o.z) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS f2z
  FROM p_f2 a JOIN p_f2 o ON a.run_id = o.run_id AND a.t = o.t AND a.id <> o.id
  GROUP BY a.run_id, a.t, a.id
),
f2_at AS (
  SELECT s.run_id, s.t, s.id, s.m, s.g, f2.f2x * s.dt * s.dt * 0.5 * 0.5 / 2 + s.vx * s.dt * 0.5 + s.x AS x, f2.f2y * s.dt * s.dt * 0.5 * 0.5 / 2 + s.vy * s.dt * 0.5 + s.y AS y,
         f2.f2z * s.dt * s.dt * 0.5 * 0.5 / 2 + s.vz * s.dt * 0.5 + s.z AS z
  FROM sys s JOIN f2 ON f2.run_id = s.run_id AND f2.t = s.t AND f2.id = s.id
),
p_f3 AS (
  SELECT run_id, t, id, x AS x, y AS y, z AS z, m, g FROM f2_at
), f3 AS (
  SELECT a.run_id, a.t, a.id,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.x - o.x) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS f3x,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.y - o.y) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS f3y,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.z - o.z) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS f3z
  FROM p_f3 a JOIN p_f3 o ON a.run_id = o.run_id AND a.t = o.t AND a.id <> o.id
  GROUP BY a.run_id, a.t, a.id
),
f3_at AS (
  SELECT s.run_id, s.t, s.id, s.m, s.g, f3.f3x * s.dt * s.dt * 1.0 * 1.0 / 2 + s.vx * s.dt * 1.0 + s.x AS x, f3.f3y * s.dt * s.dt * 1.0 * 1.0 / 2 + s.vy * s.dt * 1.0 + s.y AS y,
         f3.f3z * s.dt * s.dt * 1.0 * 1.0 / 2 + s.vz * s.dt * 1.0 + s.z AS z
  FROM sys s JOIN f3 ON f3.run_id = s.run_id AND f3.t = s.t AND f3.id = s.id
),
p_f4 AS (
  SELECT run_id, t, id, x AS x, y AS y, z AS z, m, g FROM f3_at
), f4 AS (
  SELECT a.run_id, a.t, a.id,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.x - o.x) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS f4x,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.y - o.y) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS f4y,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.z - o.z) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS f4z
  FROM p_f4 a JOIN p_f4 o ON a.run_id = o.run_id AND a.t = o.t AND a.id <> o.id
  GROUP BY a.run_id, a.t, a.id
)
SELECT s.run_id, s.t, s.id, s.t + s.dt AS t_next,
       ((f1.f1x + 2 * f2.f2x + 2 * f3.f3x + f4.f4x) / 6) * s.dt * s.dt * 1.0 * 1.0 / 2 + s.vx * s.dt * 1.0 + s.x AS x,
       ((f1.f1y + 2 * f2.f2y + 2 * f3.f3y + f4.f4y) / 6) * s.dt * s.dt * 1.0 * 1.0 / 2 + s.vy * s.dt * 1.0 + s.y AS y,
       ((f1.f1z + 2 * f2.f2z + 2 * f3.f3z + f4.f4z) / 6) * s.dt * s.dt * 1.0 * 1.0 / 2 + s.vz * s.dt * 1.0 + s.z AS z,
       ((f1.f1x + 2 * f2.f2x + 2 * f3.f3x + f4.f4x) / 6) * s.dt + s.vx AS vx,
       ((f1.f1y + 2 * f2.f2y + 2 * f3.f3y + f4.f4y) / 6) * s.dt + s.vy AS vy,
       ((f1.f1z + 2 * f2.f2z + 2 * f3.f3z + f4.f4z) / 6) * s.dt + s.vz AS vz,
       s.m, s.method
FROM sys s JOIN f1 ON f1.run_id = s.run_id AND f1.t = s.t AND f1.id = s.id JOIN f2 ON f2.run_id = s.run_id AND f2.t = s.t AND f2.id = s.id JOIN f3 ON f3.run_id = s.run_id AND f3.t = s.t AND f3.id = s.id JOIN f4 ON f4.run_id = s.run_id AND f4.t = s.t AND f4.id = s.id
)
UNION ALL
SELECT * FROM (WITH sys AS (
  SELECT s.run_id, s.t, s.id, s.x, s.y, s.z, s.vx, s.vy, s.vz, s.m, r.g, r.dt, r.method
  FROM states s JOIN runs r ON r.run_id = s.run_id
  WHERE s.x IS NOT NULL AND s.y IS NOT NULL AND s.z IS NOT NULL
    AND s.vx IS NOT NULL AND s.vy IS NOT NULL AND s.vz IS NOT NULL AND s.m IS NOT NULL AND r.method = 'vlf'
),
p_f0 AS (
  SELECT run_id, t, id, x AS x, y AS y, z AS z, m, g FROM sys
), f0 AS (
  SELECT a.run_id, a.t, a.id,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.x - o.x) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS f0x,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.y - o.y) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS f0y,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.z - o.z) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS f0z
  FROM p_f0 a JOIN p_f0 o ON a.run_id = o.run_id AND a.t = o.t AND a.id <> o.id
  GROUP BY a.run_id, a.t, a.id
),
r1 AS (
  SELECT s.run_id, s.t, s.id, s.m, s.g, f0.f0x * s.dt * s.dt * 1.0 * 1.0 / 2 + s.vx * s.dt * 1.0 + s.x AS x, f0.f0y * s.dt * s.dt * 1.0 * 1.0 / 2 + s.vy * s.dt * 1.0 + s.y AS y,
         f0.f0z * s.dt * s.dt * 1.0 * 1.0 / 2 + s.vz * s.dt * 1.0 + s.z AS z
  FROM sys s JOIN f0 ON f0.run_id = s.run_id AND f0.t = s.t AND f0.id = s.id
),
p_f1 AS (
  SELECT run_id, t, id, x AS x, y AS y, z AS z, m, g FROM r1
), f1 AS (
  SELECT a.run_id, a.t, a.id,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.x - o.x) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS f1x,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.y - o.y) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS f1y,
         -max(a.g) * sum(CASE WHEN sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) > 0 THEN o.m * (a.z - o.z) / pow(sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)), 3) ELSE 0.0 END) AS f1z
  FROM p_f1 a JOIN p_f1 o ON a.run_id = o.run_id AND a.t = o.t AND a.id <> o.id
  GROUP BY a.run_id, a.t, a.id
)
SELECT s.run_id, s.t, s.id, s.t + s.dt AS t_next,
       r1.x AS x,
       r1.y AS y,
       r1.z AS z,
       (f0.f0x + f1.f1x) * s.dt / 2 + s.vx AS vx,
       (f0.f0y + f1.f1y) * s.dt / 2 + s.vy AS vy,
       (f0.f0z + f1.f1z) * s.dt / 2 + s.vz AS vz,
       s.m, s.method
FROM sys s JOIN f0 ON f0.run_id = s.run_id AND f0.t = s.t AND f0.id = s.id JOIN f1 ON f1.run_id = s.run_id AND f1.t = s.t AND f1.id = s.id JOIN r1 ON r1.run_id = s.run_id AND r1.t = s.t AND r1.id = s.id
)
)
