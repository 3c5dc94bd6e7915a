"""Predefined queries over a data directory that stores each table as `<name>.parquet`.

Every query takes `(spark, data_dir)` and returns a DataFrame. Queries that run a job write its outputs
to a new scratch path in the shared directory. If a query can be expressed in SQL, a constant named
after it holds the equivalent DuckDB SQL, and the tests compare the two results.
"""
