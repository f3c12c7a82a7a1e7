WITH r AS (
  SELECT file_path, line_no, line, string_split(regexp_replace(regexp_replace(line, '\r\z', ''), '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\p{Zl}\p{Zp}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\p{Zl}\p{Zp}]+\z', '', 'g'), ',') AS f
  FROM landed_lines WHERE starts_with(file_path, 'results/E_TEST') AND regexp_replace(regexp_replace(line, '\r\z', ''), '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\p{Zl}\p{Zp}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\p{Zl}\p{Zp}]+\z', '', 'g') <> ''
), rt AS (
  SELECT file_path, line_no, line, len(f) AS n, f[1] AS name, CASE WHEN regexp_full_match(f[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[2] AS DOUBLE)) THEN TRY_CAST(f[2] AS DOUBLE) END AS e, CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[3] AS DOUBLE)) THEN TRY_CAST(f[3] AS DOUBLE) END AS target_e,
         CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[4] AS DOUBLE)) THEN TRY_CAST(f[4] AS DOUBLE) END AS difference
  FROM r
), rv AS (
  SELECT *, n = 4 AND name <> '' AND e IS NOT NULL AND target_e IS NOT NULL AND difference IS NOT NULL AS ok FROM rt
)
SELECT file_path, CAST(line_no AS INTEGER) AS line_no, name, e, target_e, difference FROM rv WHERE ok
