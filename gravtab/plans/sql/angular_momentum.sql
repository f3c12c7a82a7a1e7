WITH s AS (
  SELECT run_id, t, sum(m * (y * vz - z * vy)) AS jx, sum(m * (z * vx - x * vz)) AS jy,
         sum(m * (x * vy - y * vx)) AS jz
  FROM states
  WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
    AND vx IS NOT NULL AND vy IS NOT NULL AND vz IS NOT NULL AND m IS NOT NULL
  GROUP BY run_id, t
)
SELECT run_id, t, jx, jy, jz, sqrt(jx * jx + jy * jy + jz * jz) AS j FROM s
