"""Ready-to-run entry points for every job and report.

Each query takes a SparkSession and a directory of Parquet tables and returns a DataFrame. Jobs write to a
new directory under ``spark.checkpoint.dir`` and return their output. The ``*_sql`` modules provide
equivalent DuckDB queries to validate the results independently.
"""
