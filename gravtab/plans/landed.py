"""Jobs over the landed raw text files.

Jobs that write take a ``target`` folder (default: a new one under the
checkpoint directory) and fail if it holds their output, unless ``replace`` is
set. Rejected lines go to its table ``quarantine``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravtab.plans.clusters import body_energy, file_name, write_check_csv
from gravtab.session import output_folder, store_table, write_mode
from gravtab.sources import landed
from gravtab.sources.tables import read_table

# The project's own energy check compares every file with a Plummer sphere
# in N-body units: target energy -0.25, tolerance 1e-4.
PLUMMER_TARGET_E = -0.25
PLUMMER_TOLERANCE = 1e-4


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "landed_lines")


def ingest_cluster_files(spark: SparkSession, base_dir: str, target: str | None = None,
                         replace: bool = False) -> DataFrame:
    """Typed bodies of the landed cluster CSV files, fields bound by header."""
    folder, mode = output_folder(spark, target, "cluster-files"), write_mode(replace)
    bodies, rejected = landed.parse_cluster_files(_lines(spark, base_dir))
    rejected.write.mode(mode).parquet(f"{folder}/quarantine")
    bodies.write.mode(mode).parquet(f"{folder}/bodies")
    return spark.read.parquet(f"{folder}/bodies")


def ragged_row_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed cluster or result line that cannot become a row, with the reason."""
    return landed.rejected_lines(_lines(spark, base_dir))


def convert_plummer_text(spark: SparkSession, base_dir: str, target: str | None = None,
                         replace: bool = False) -> DataFrame:
    """Numbered cluster rows from raw generator text output."""
    folder, mode = output_folder(spark, target, "generator-files"), write_mode(replace)
    rows, rejected = landed.convert_generator_text(_lines(spark, base_dir))
    rejected.write.mode(mode).parquet(f"{folder}/quarantine")
    landed.write_cluster_csv(rows, f"{folder}/clusters", mode)
    return landed.read_cluster_csv(spark, f"{folder}/clusters")


def load_check_results(spark: SparkSession, base_dir: str, target: str | None = None,
                       replace: bool = False) -> DataFrame:
    """Typed rows of the headerless energy-check result files."""
    folder, mode = output_folder(spark, target, "check-results"), write_mode(replace)
    rows, rejected = landed.parse_check_results(_lines(spark, base_dir))
    rejected.write.mode(mode).parquet(f"{folder}/quarantine")
    rows.write.mode(mode).parquet(f"{folder}/results")
    return spark.read.parquet(f"{folder}/results")


def landed_file_energy_check(spark: SparkSession, base_dir: str, target: str | None = None,
                             replace: bool = False) -> DataFrame:
    """Energy of every landed cluster file against the Plummer target."""
    folder, mode = output_folder(spark, target, "file-check"), write_mode(replace)
    bodies, rejected = landed.parse_cluster_files(_lines(spark, base_dir))
    rejected.write.mode(mode).parquet(f"{folder}/quarantine")
    e = body_energy(bodies, "file_path")
    diff = F.abs(F.col("e") - F.lit(PLUMMER_TARGET_E))
    result = store_table(e.select(
        "file_path", file_name(F.col("file_path")).alias("name"), "e",
        F.lit(PLUMMER_TARGET_E).alias("target_e"), diff.alias("difference"),
        (diff <= F.lit(PLUMMER_TOLERANCE)).alias("passed")), "file-check")
    write_check_csv(result, f"{folder}/results", mode)
    return result
