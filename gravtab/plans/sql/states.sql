SELECT run_id,
       coalesce(t, try_cast(regexp_extract(source_file, '/t([^/]*)/[^/]*$', 1) AS DOUBLE)) AS t,
       id,
       (max({'w': written_at, 'v': x}) FILTER (WHERE x IS NOT NULL)).v AS x,
       (max({'w': written_at, 'v': y}) FILTER (WHERE y IS NOT NULL)).v AS y,
       (max({'w': written_at, 'v': z}) FILTER (WHERE z IS NOT NULL)).v AS z,
       (max({'w': written_at, 'v': vx}) FILTER (WHERE vx IS NOT NULL)).v AS vx,
       (max({'w': written_at, 'v': vy}) FILTER (WHERE vy IS NOT NULL)).v AS vy,
       (max({'w': written_at, 'v': vz}) FILTER (WHERE vz IS NOT NULL)).v AS vz,
       (max({'w': written_at, 'v': m}) FILTER (WHERE m IS NOT NULL)).v AS m,
       max(written_at) AS written_at
FROM snapshots
GROUP BY 1, 2, 3
