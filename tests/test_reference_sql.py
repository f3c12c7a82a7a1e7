"""Every job that has reference SQL must return the same rows as that SQL."""

import importlib
import os
import pkgutil

import pytest

import gravtab.plans
from gravtab.plans.reference_sql import available, reference_sql
from tests.oracle import assert_frames_match, duck_frame, spark_frame

# Key columns of each job's result (rows are compared after sorting by them).
KEYS = {
    "ingest_snapshots": ("run_id", "t", "id"),
    "centre_of_mass": ("run_id", "t"),
    "kinetic_energy": ("run_id", "t"),
    "potential_energy": ("run_id", "t"),
    "total_energy": ("run_id", "t"),
    "virial_ratio": ("run_id", "t"),
    "angular_momentum": ("run_id", "t"),
    "total_momentum": ("run_id", "t"),
    "velocity_dispersion": ("run_id", "t"),
    "state_vector_sum": ("run_id", "t"),
    "pair_acceleration": ("run_id", "t", "id"),
    "pair_contributions": ("run_id", "t", "id", "id_other"),
    "top_contributors": ("run_id", "t", "id", "rank"),
    "unordered_pair_distances": ("run_id", "t", "id", "id_other"),
    "close_encounters": ("run_id", "t", "id", "id_other"),
    "nearest_neighbour": ("run_id", "t", "id"),
    "min_pair_distance": ("run_id", "t"),
    "bound_pairs": ("run_id", "t", "id"),
    "cluster_core": ("run_id", "t"),
    "best_step_settings": ("run_id",),
    "run_output_coverage": ("run_id",),
    "restart_input_files": ("run_id", "id"),
    "force_balance_check": ("run_id", "t"),
    "escaper_detection": ("run_id", "t", "id"),
    "half_mass_radius": ("run_id", "t"),
    "lagrangian_radii": ("run_id", "t"),
    "mass_profile": ("run_id", "t", "id"),
    "closest_to_centroid": ("run_id", "t"),
    "energy_check": ("cluster_id",),
    "cluster_catalog_check": ("cluster_id",),
    "capped_cluster_load": ("cluster_id", "id"),
    "initial_state_abs_diff": ("run_id", "id"),
    "initial_state_total_error": ("run_id",),
    "initial_state_mse": ("run_id",),
    "initial_state_rmse": ("run_id",),
    "initial_state_unmatched": ("run_id",),
    "diag_energy_drift": ("run_id", "t"),
    "energy_conservation_summary": ("run_id",),
    "top_runs_by_drift": ("rank",),
    "step_order_estimate": ("method",),
    "drift_curves": ("run_id", "t"),
    "snapshot_energy_drift": ("run_id", "t"),
    "diag_vs_snapshot_energy": ("run_id", "t"),
    "snapshot_time_from_path": ("run_id", "source_file"),
    "table_totals": (),
    "duplicate_rows_report": ("run_id",),
    "incomplete_snapshots": ("run_id", "t"),
    "restart_resume_point": ("run_id",),
    "late_arrivals_report": ("run_id",),
    "snapshot_index": ("run_id", "t"),
    "cadence_sample": ("run_id", "t"),
    "snapshot_global_index": ("index",),
    "state_elementwise": ("op", "run_id", "t", "id"),
    "unstable_runs": ("run_id",),
    "centroid_drift": ("run_id",),
    "track_path_length": ("run_id", "id"),
    "displacement_first_last": ("run_id", "id"),
    "state_ratio_first_last": ("run_id", "id"),
    "run_output_label": ("run_id",),
    "run_size_label": ("run_id",),
    "run_report": ("run_id",),
    "speed_histogram": ("run_id", "bin"),
    "density_grid_2d": ("run_id", "cx", "cy"),
    "density_grid_3d": ("run_id", "cx", "cy", "cz"),
    "ingest_cluster_files": ("file_path", "id"),
    "ragged_row_quarantine": ("file_path", "line_no"),
    "convert_plummer_text": ("file_path", "id"),
    "load_check_results": ("file_path", "line_no"),
    "landed_file_energy_check": ("file_path",),
    "step_euler": ("run_id", "t", "id"),
    "step_improved_euler": ("run_id", "t", "id"),
    "step_rk4": ("run_id", "t", "id"),
    "step_leapfrog": ("run_id", "t", "id"),
    "step_by_method": ("run_id", "t", "id"),
    "method_comparison": ("run_a", "run_b"),
    "export_states_csv": ("run_id", "t", "id"),
}
# Looser tolerance where sums cancel (values near 0 compared absolutely).
TOLERANCE = {
    "force_balance_check": (1e-6, 1e-9),
    "angular_momentum": (1e-9, 1e-12),
    "centroid_drift": (1e-7, 1e-12),
    "method_comparison": (1e-7, 1e-12),
    "total_momentum": (1e-9, 1e-12),
    "state_vector_sum": (1e-9, 1e-12),
    "velocity_dispersion": (1e-9, 1e-12),
}


def job(name):
    for info in pkgutil.iter_modules(gravtab.plans.__path__):
        module = importlib.import_module(f"gravtab.plans.{info.name}")
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, data_root, name, folder):
    base = os.path.join(data_root, folder)
    got = spark_frame(job(name)(spark, base))
    want = duck_frame(base, reference_sql(name))
    rtol, atol = TOLERANCE.get(name, (1e-9, 1e-9))
    assert_frames_match(got, want, KEYS.get(name, tuple(got.columns)), rtol=rtol, atol=atol)
