SELECT run_id, t,
       (max({'w': written_at, 'v': e}) FILTER (WHERE e IS NOT NULL)).v AS e
FROM diag_log
GROUP BY run_id, t
