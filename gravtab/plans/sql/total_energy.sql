SELECT * FROM snapshot_energy
