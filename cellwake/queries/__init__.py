"""Predefined queries that run the jobs on a data directory containing one Parquet dataset per table.

Each query takes ``(spark, data_dir)``, runs its job in a new scratch directory and returns the result with a flat
schema. The ``*_SQL`` constant next to a query is its DuckDB SQL equivalent; the tests compare the two results.
"""
