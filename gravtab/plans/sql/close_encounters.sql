SELECT * FROM (
  WITH b AS (
    SELECT * FROM states WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
  )
  SELECT a.run_id, a.t, a.id, o.id AS id_other,
         sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) AS dist
  FROM b a JOIN b o ON a.run_id = o.run_id AND a.t = o.t AND a.id < o.id
) WHERE dist <= 0.01
