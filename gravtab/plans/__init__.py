"""Jobs: each function takes (spark, base_dir) and returns the result DataFrame.

``base_dir`` is a folder holding the archive tables as Parquet (see
``gravtab.sources.tables``). Jobs are lazy; nothing runs until an action.
"""
