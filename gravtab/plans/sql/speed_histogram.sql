WITH v AS (
  SELECT run_id, sqrt(vx * vx + vy * vy + vz * vz) AS speed FROM states
  WHERE vx IS NOT NULL AND vy IS NOT NULL AND vz IS NOT NULL
), s AS (
  SELECT run_id, count(*) AS n, min(speed) AS lo, max(speed) AS hi,
         quantile_cont(speed, 0.25) AS p25, quantile_cont(speed, 0.75) AS p75
  FROM v GROUP BY run_id
), w AS (
  SELECT *, CASE WHEN p75 - p25 > 0
                 THEN least(2.0 * (p75 - p25) * pow(n::DOUBLE, -1.0 / 3.0), (hi - lo) / (log2(n::DOUBLE) + 1.0))
                 ELSE (hi - lo) / (log2(n::DOUBLE) + 1.0) END AS width
  FROM s
), b AS (
  SELECT run_id, CAST(CASE WHEN width > 0 THEN ceil((hi - lo) / width) ELSE 1 END AS INTEGER) AS bins,
         CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS first_, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS last_
  FROM w
), e AS (
  SELECT *, (last_ - first_) / bins AS step FROM b
), loc AS (
  SELECT v.run_id, v.speed, e.bins, e.first_, e.last_, e.step,
         least(CAST(trunc((v.speed - e.first_) / (e.last_ - e.first_) * e.bins) AS INTEGER), e.bins - 1) AS i0
  FROM v JOIN e ON e.run_id = v.run_id
), loc1 AS (
  SELECT *, CASE WHEN speed < (CASE WHEN i0 >= bins THEN last_ ELSE i0 * step + first_ END) THEN i0 - 1 ELSE i0 END AS i1
  FROM loc
), loc2 AS (
  SELECT run_id, CASE WHEN speed >= (CASE WHEN i1 + 1 >= bins THEN last_ ELSE (i1 + 1) * step + first_ END)
                       AND i1 <> bins - 1 THEN i1 + 1 ELSE i1 END AS i
  FROM loc1
), c AS (SELECT run_id, i + 1 AS bin, count(*) AS cnt FROM loc2 GROUP BY ALL),
allb AS (SELECT e.*, unnest(range(1, bins + 1)) AS bin FROM e)
SELECT a.run_id, CAST(a.bin AS INTEGER) AS bin,
       CASE WHEN a.bin - 1 >= a.bins THEN a.last_ ELSE (a.bin - 1) * a.step + a.first_ END AS lo_edge,
       CASE WHEN a.bin >= a.bins THEN a.last_ ELSE a.bin * a.step + a.first_ END AS hi_edge,
       coalesce(c.cnt, 0)::BIGINT AS count
FROM allb a LEFT JOIN c ON c.run_id = a.run_id AND c.bin = a.bin
