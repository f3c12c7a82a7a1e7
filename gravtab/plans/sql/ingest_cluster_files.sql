WITH c AS (
  SELECT file_path, line_no, line, regexp_replace(regexp_replace(line, '\r\z', ''), '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\p{Zl}\p{Zp}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\p{Zl}\p{Zp}]+\z', '', 'g') AS s
  FROM landed_lines WHERE starts_with(file_path, 'incoming/csv/')
), h AS (
  SELECT file_path, array_to_string(list_transform(string_split(lower(s), ','), lambda p: trim(p)), ',') AS hkey FROM c WHERE line_no = 1
), hh AS (
  SELECT file_path, hkey,
         CASE WHEN hkey = 'id,x,y,z,vx,vy,vz,m' THEN 'first' WHEN hkey = 'x,y,z,vx,vy,vz,m,id' THEN 'last' END AS ord
  FROM h
), b AS (
  SELECT c.*, hh.ord, hh.hkey FROM c LEFT JOIN hh ON hh.file_path = c.file_path
), d AS (
  SELECT *, string_split(s, ',') AS f FROM b
  WHERE ord IS NOT NULL AND line_no > 1 AND s <> '' AND array_to_string(list_transform(string_split(lower(s), ','), lambda p: trim(p)), ',') <> hkey
), t AS (
  SELECT file_path, line_no, line, len(f) AS n,
         CASE WHEN regexp_full_match(CASE WHEN ord = 'first' THEN f[1] ELSE f[8] END, '\+?[0-9]+') AND TRY_CAST(CASE WHEN ord = 'first' THEN f[1] ELSE f[8] END AS INTEGER) > 0 THEN TRY_CAST(CASE WHEN ord = 'first' THEN f[1] ELSE f[8] END AS INTEGER) END AS id,
         CASE WHEN regexp_full_match(CASE WHEN ord = 'first' THEN f[2] ELSE f[1] END, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(CASE WHEN ord = 'first' THEN f[2] ELSE f[1] END AS DOUBLE)) THEN TRY_CAST(CASE WHEN ord = 'first' THEN f[2] ELSE f[1] END AS DOUBLE) END AS x,
         CASE WHEN regexp_full_match(CASE WHEN ord = 'first' THEN f[3] ELSE f[2] END, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(CASE WHEN ord = 'first' THEN f[3] ELSE f[2] END AS DOUBLE)) THEN TRY_CAST(CASE WHEN ord = 'first' THEN f[3] ELSE f[2] END AS DOUBLE) END AS y,
         CASE WHEN regexp_full_match(CASE WHEN ord = 'first' THEN f[4] ELSE f[3] END, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(CASE WHEN ord = 'first' THEN f[4] ELSE f[3] END AS DOUBLE)) THEN TRY_CAST(CASE WHEN ord = 'first' THEN f[4] ELSE f[3] END AS DOUBLE) END AS z,
         CASE WHEN regexp_full_match(CASE WHEN ord = 'first' THEN f[5] ELSE f[4] END, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(CASE WHEN ord = 'first' THEN f[5] ELSE f[4] END AS DOUBLE)) THEN TRY_CAST(CASE WHEN ord = 'first' THEN f[5] ELSE f[4] END AS DOUBLE) END AS vx,
         CASE WHEN regexp_full_match(CASE WHEN ord = 'first' THEN f[6] ELSE f[5] END, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(CASE WHEN ord = 'first' THEN f[6] ELSE f[5] END AS DOUBLE)) THEN TRY_CAST(CASE WHEN ord = 'first' THEN f[6] ELSE f[5] END AS DOUBLE) END AS vy,
         CASE WHEN regexp_full_match(CASE WHEN ord = 'first' THEN f[7] ELSE f[6] END, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(CASE WHEN ord = 'first' THEN f[7] ELSE f[6] END AS DOUBLE)) THEN TRY_CAST(CASE WHEN ord = 'first' THEN f[7] ELSE f[6] END AS DOUBLE) END AS vz,
         CASE WHEN regexp_full_match(CASE WHEN ord = 'first' THEN f[8] ELSE f[7] END, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(CASE WHEN ord = 'first' THEN f[8] ELSE f[7] END AS DOUBLE)) THEN TRY_CAST(CASE WHEN ord = 'first' THEN f[8] ELSE f[7] END AS DOUBLE) END AS m
  FROM d
), v AS (
  SELECT *, n = 8 AND id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL AND vx IS NOT NULL AND vy IS NOT NULL AND vz IS NOT NULL AND m IS NOT NULL AS ok FROM t
), fv AS (
  SELECT *, min(line_no) OVER (PARTITION BY file_path, id) AS first_line FROM v WHERE ok
)
SELECT file_path, id, x, y, z, vx, vy, vz, m FROM fv WHERE line_no = first_line
