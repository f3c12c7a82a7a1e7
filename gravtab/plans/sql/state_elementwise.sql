WITH times AS (
  SELECT run_id, t, lead(t) OVER (PARTITION BY run_id ORDER BY t) AS t2
  FROM (SELECT DISTINCT run_id, t FROM states WHERE t IS NOT NULL)
), l AS (
  SELECT s.* FROM states s JOIN times n ON n.run_id = s.run_id AND n.t = s.t WHERE n.t2 IS NOT NULL
), r AS (
  SELECT s.* REPLACE (n.t AS t) FROM states s JOIN times n ON n.run_id = s.run_id AND n.t2 = s.t
), j AS (
  SELECT coalesce(l.run_id, r.run_id) AS run_id, coalesce(l.t, r.t) AS t, coalesce(l.id, r.id) AS id,
         CASE WHEN r.run_id IS NULL THEN 'left' WHEN l.run_id IS NULL THEN 'right' ELSE 'both' END AS side,
         l.x AS lx, l.y AS ly, l.z AS lz, l.vx AS lvx, l.vy AS lvy, l.vz AS lvz, l.m AS lm,
         r.x AS rx, r.y AS ry, r.z AS rz, r.vx AS rvx, r.vy AS rvy, r.vz AS rvz, r.m AS rm
  FROM l FULL JOIN r ON r.run_id = l.run_id AND r.t = l.t AND r.id = l.id
)
SELECT '+' AS op, run_id, t, id, side, lx + rx AS x, ly + ry AS y, lz + rz AS z,
       lvx + rvx AS vx, lvy + rvy AS vy, lvz + rvz AS vz, lm + rm AS m FROM j
UNION ALL
SELECT '-', run_id, t, id, side, lx - rx, ly - ry, lz - rz, lvx - rvx, lvy - rvy, lvz - rvz, lm - rm FROM j
UNION ALL
SELECT '*', run_id, t, id, side, lx * rx, ly * ry, lz * rz, lvx * rvx, lvy * rvy, lvz * rvz, lm * rm FROM j
UNION ALL
SELECT '/', run_id, t, id, side, lx / nullif(rx, 0), ly / nullif(ry, 0), lz / nullif(rz, 0),
       lvx / nullif(rvx, 0), lvy / nullif(rvy, 0), lvz / nullif(rvz, 0), lm / nullif(rm, 0) FROM j
