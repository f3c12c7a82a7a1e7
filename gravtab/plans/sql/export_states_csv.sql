SELECT run_id, t, id, x, y, z, vx, vy, vz, m FROM states
