WITH r AS (
  SELECT run_id, coalesce(t, try_cast(regexp_extract(source_file, '/t([^/]*)/[^/]*$', 1) AS DOUBLE)) AS tt, written_at
  FROM snapshots
), f AS (SELECT run_id, tt, min(written_at) AS w0 FROM r GROUP BY run_id, tt),
j AS (
  SELECT r.run_id, (epoch_us(r.written_at) - epoch_us(f.w0)) / 1e6 AS delay
  FROM r JOIN f ON f.run_id = r.run_id AND f.tt = r.tt
)
SELECT j.run_id, count(*) AS n_rows, count(*) FILTER (WHERE delay > 600.0) AS n_late,
       coalesce(max(delay), 0.0) AS max_delay_s,
       (SELECT count(*) FROM f WHERE f.run_id = j.run_id) AS n_times
FROM j GROUP BY j.run_id
