"""Access to the stored tables of a simulation archive.

An archive folder holds one Parquet table per name: runs, clusters,
cluster_bodies, snapshots, diag_log, landed_lines, check_targets. Reads are
lazy; Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("runs", "clusters", "cluster_bodies", "snapshots", "diag_log",
          "landed_lines", "check_targets")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))
