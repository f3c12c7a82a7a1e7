WITH f AS (
  SELECT run_id, (min({'t': t, 'e': e})).e AS e0 FROM diag_entries GROUP BY run_id
), d AS (
  SELECT d.run_id, d.t, CASE WHEN f.e0 <> 0 THEN (d.e - f.e0) / f.e0 END AS de
  FROM diag_entries d JOIN f ON f.run_id = d.run_id
), l AS (
  SELECT run_id, TRY_CAST(NULLIF(regexp_extract(run_name, 'plummer([0-9]+)', 1), '') AS INTEGER) AS label FROM runs
)
SELECT d.run_id, l.label, d.t, abs(d.de) AS abs_de
FROM d LEFT JOIN l ON l.run_id = d.run_id
WHERE d.t > 0 AND d.de IS NOT NULL
