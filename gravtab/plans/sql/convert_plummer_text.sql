WITH r AS (
  SELECT file_path, line_no, line FROM landed_lines
  WHERE starts_with(file_path, 'incoming/raw/') AND line_no > 1 AND line <> ''
), n AS (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS id, regexp_replace(regexp_replace(line, '\r\z', ''), '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\p{Zl}\p{Zp}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\p{Zl}\p{Zp}]+\z', '', 'g') AS s FROM r
), f AS (
  SELECT *, list_transform(string_split(s, ','), lambda p: regexp_replace(regexp_replace(p, '\r\z', ''), '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\p{Zl}\p{Zp}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\p{Zl}\p{Zp}]+\z', '', 'g')) AS f FROM n WHERE s <> ''
), t AS (
  SELECT regexp_replace(file_path, '\.txt$', '.csv') AS file_path, CAST(id AS INTEGER) AS id, len(f) AS k,
         CASE WHEN regexp_full_match(f[1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[1] AS DOUBLE)) THEN TRY_CAST(f[1] AS DOUBLE) END AS x,
         CASE WHEN regexp_full_match(f[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[2] AS DOUBLE)) THEN TRY_CAST(f[2] AS DOUBLE) END AS y,
         CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[3] AS DOUBLE)) THEN TRY_CAST(f[3] AS DOUBLE) END AS z,
         CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[4] AS DOUBLE)) THEN TRY_CAST(f[4] AS DOUBLE) END AS vx,
         CASE WHEN regexp_full_match(f[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[5] AS DOUBLE)) THEN TRY_CAST(f[5] AS DOUBLE) END AS vy,
         CASE WHEN regexp_full_match(f[6], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[6] AS DOUBLE)) THEN TRY_CAST(f[6] AS DOUBLE) END AS vz,
         CASE WHEN regexp_full_match(f[7], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[7] AS DOUBLE)) THEN TRY_CAST(f[7] AS DOUBLE) END AS m
  FROM f
)
SELECT file_path, id, x, y, z, vx, vy, vz, m FROM t
WHERE k = 7 AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL AND vx IS NOT NULL AND vy IS NOT NULL AND vz IS NOT NULL AND m IS NOT NULL
