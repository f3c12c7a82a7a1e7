"""Preparation of text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame,
and a job of (spark, base_dir) that applies it to a whole corpus table.
"""
