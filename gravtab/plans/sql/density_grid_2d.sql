WITH l AS (
  SELECT s.* FROM states s JOIN (SELECT run_id, max(t) AS t FROM states GROUP BY run_id) m
    ON m.run_id = s.run_id AND m.t = s.t
)
SELECT run_id, CAST(floor(x / 0.1) AS BIGINT) AS cx, CAST(floor(y / 0.1) AS BIGINT) AS cy,
       count(*) AS count, sum(m) AS m_sum
FROM l WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
