SELECT run_id, TRY_CAST(NULLIF(regexp_extract(run_name, 'plummer(\p{Nd}+)', 1), '') AS BIGINT) AS size
FROM runs
