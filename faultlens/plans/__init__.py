"""Named reports. Each takes a SparkSession and a data directory and returns a DataFrame.

The ``*_sql`` modules contain DuckDB SQL reference implementations that the tests compare against.
"""
