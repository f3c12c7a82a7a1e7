SELECT count(*) AS n_states, count(DISTINCT run_id) AS n_runs,
       count(DISTINCT (run_id, t)) AS n_snapshots, sum(m) AS sum_m, max(t) AS max_t,
       max(greatest(abs(x), abs(y), abs(z))) AS max_abs_pos
FROM states
