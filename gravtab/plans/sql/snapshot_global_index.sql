SELECT row_number() OVER (ORDER BY t NULLS FIRST, run_id, id) AS index, run_id, t, id FROM states
