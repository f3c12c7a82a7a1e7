WITH b AS (
  SELECT * FROM states
  WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL AND m IS NOT NULL
), p AS (
  SELECT a.run_id, a.t, a.id, o.id AS id_other, o.m AS mo,
         sqrt((a.x - o.x) * (a.x - o.x) + (a.y - o.y) * (a.y - o.y) + (a.z - o.z) * (a.z - o.z)) AS dist
  FROM b a JOIN b o ON a.run_id = o.run_id AND a.t = o.t AND a.id <> o.id
), c AS (
  SELECT run_id, t, id, id_other, mo / (dist * dist) AS norm FROM p WHERE dist > 0
), r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, t, id ORDER BY norm DESC, id_other) AS rank,
         sum(norm) OVER (PARTITION BY run_id, t, id) AS total
  FROM c
)
SELECT run_id, t, id, CAST(rank AS INTEGER) AS rank, id_other, norm,
       CASE WHEN total <> 0 THEN norm / total END AS share
FROM r WHERE rank <= 3
