SELECT s.*, coalesce(r.g, 1.0) AS g
FROM states s LEFT JOIN runs r ON r.run_id = s.run_id
