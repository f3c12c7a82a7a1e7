WITH sp AS (SELECT run_id, min(t) AS t_first, max(t) AS t_last FROM states GROUP BY run_id),
f AS (SELECT s.* FROM states s JOIN sp ON sp.run_id = s.run_id AND s.t = sp.t_first),
l AS (SELECT s.* FROM states s JOIN sp ON sp.run_id = s.run_id AND s.t = sp.t_last)
SELECT f.run_id, f.id,
       CASE WHEN f.x <> 0 THEN l.x / f.x END AS r_x, CASE WHEN f.y <> 0 THEN l.y / f.y END AS r_y,
       CASE WHEN f.z <> 0 THEN l.z / f.z END AS r_z, CASE WHEN f.vx <> 0 THEN l.vx / f.vx END AS r_vx,
       CASE WHEN f.vy <> 0 THEN l.vy / f.vy END AS r_vy, CASE WHEN f.vz <> 0 THEN l.vz / f.vz END AS r_vz,
       CASE WHEN f.m <> 0 THEN l.m / f.m END AS r_m
FROM f JOIN l ON l.run_id = f.run_id AND l.id = f.id
