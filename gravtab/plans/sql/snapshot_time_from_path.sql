SELECT run_id, source_file,
       try_cast(regexp_extract(source_file, '/t([^/]*)/[^/]*$', 1) AS DOUBLE) AS t_path,
       count(*) AS n_rows, count(*) FILTER (WHERE t IS NULL) AS n_t_null, min(t) AS t_min, max(t) AS t_max,
       CASE WHEN try_cast(regexp_extract(source_file, '/t([^/]*)/[^/]*$', 1) AS DOUBLE) IS NOT NULL
            THEN coalesce(bool_and(t = try_cast(regexp_extract(source_file, '/t([^/]*)/[^/]*$', 1) AS DOUBLE)), true)
       END AS consistent
FROM snapshots GROUP BY run_id, source_file
