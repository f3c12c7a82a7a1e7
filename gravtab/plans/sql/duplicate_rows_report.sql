WITH r AS (
  SELECT *, coalesce(t, try_cast(regexp_extract(source_file, '/t([^/]*)/[^/]*$', 1) AS DOUBLE)) AS tt FROM snapshots
), d AS (
  SELECT run_id, tt, id, t, x, y, z, vx, vy, vz, m, source_file, written_at, count(*) AS c FROM r GROUP BY ALL
), k AS (
  SELECT run_id, tt, id, sum(c) AS rows_, count(*) AS distinct_,
         coalesce(max(x) <> min(x), false) OR coalesce(max(y) <> min(y), false) OR coalesce(max(z) <> min(z), false)
         OR coalesce(max(vx) <> min(vx), false) OR coalesce(max(vy) <> min(vy), false)
         OR coalesce(max(vz) <> min(vz), false) OR coalesce(max(m) <> min(m), false) AS conflict
  FROM d GROUP BY run_id, tt, id
)
SELECT run_id, sum(rows_)::BIGINT AS n_rows, (sum(rows_) - sum(distinct_))::BIGINT AS n_exact,
       (sum(distinct_) - count(*))::BIGINT AS n_rewritten, count(*) FILTER (WHERE conflict) AS n_conflicting,
       count(*) AS n_keys
FROM k GROUP BY run_id
