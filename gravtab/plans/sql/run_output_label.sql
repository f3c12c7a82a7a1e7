SELECT run_id,
       regexp_replace(
         regexp_replace(
           regexp_replace(run_name, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\p{Zl}\p{Zp}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\p{Zl}\p{Zp}]+\z', '', 'g'),
           '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Zs}\p{Zl}\p{Zp}]', '_', 'g'),
         '[^\p{L}\p{N}_]', '', 'g') || '-' || app_id AS label
FROM runs
