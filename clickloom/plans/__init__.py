"""Built-in queries over a directory of Parquet tables.

Each query takes a SparkSession and the data directory, and returns a DataFrame. Artifacts such as
models and streaming checkpoints are written to a new directory under ``spark.checkpoint.dir``.

Queries that can be expressed in SQL are followed by a ``*_SQL`` constant, which the tests use as a
reference implementation. It is written in DuckDB's dialect against views named after the tables.
"""
