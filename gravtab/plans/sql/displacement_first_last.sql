WITH sp AS (SELECT run_id, min(t) AS t_first, max(t) AS t_last FROM states GROUP BY run_id),
f AS (SELECT s.*, sp.t_first FROM states s JOIN sp ON sp.run_id = s.run_id AND s.t = sp.t_first),
l AS (SELECT s.*, sp.t_last FROM states s JOIN sp ON sp.run_id = s.run_id AND s.t = sp.t_last)
SELECT f.run_id, f.id, f.t_first, l.t_last, l.x - f.x AS dx, l.y - f.y AS dy, l.z - f.z AS dz,
       l.vx - f.vx AS dvx, l.vy - f.vy AS dvy, l.vz - f.vz AS dvz, l.m - f.m AS dm,
       sqrt((l.x - f.x) * (l.x - f.x) + (l.y - f.y) * (l.y - f.y) + (l.z - f.z) * (l.z - f.z)) AS dist
FROM f JOIN l ON l.run_id = f.run_id AND l.id = f.id
