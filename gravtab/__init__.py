"""Spark DataFrame analytics for gravitational N-body simulation outputs.

The package turns the tables a simulation job leaves behind (runs, initial
clusters, recorded snapshots, energy logs and raw landed files) into clean,
keyed tables and physical diagnostics. Every operator takes and returns
DataFrames, groups by key columns so one job covers any number of runs and
snapshots, and stays inside built-in Spark expressions.

Layout:
  sources/    reading, cleaning and writing tables (snapshots, bodies, landed files)
  functions/  column expressions (vectors, text cleaning, number parsing)
  operators/  DataFrame -> DataFrame building blocks (pairs, statistics, steps, ...)
  plans/      one job per published query, composed from sources and operators
  streaming/  Structured Streaming versions of the incremental loads
"""

__version__ = "0.1.0"
