"""Batch jobs. Each reads an input directory, writes to an output directory and is safe to rerun.

The output defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules
contain the DuckDB reference queries that the tests compare job results against.
"""
