"""Built-in jobs for an application database, its catalog and its query logs.

Each job takes a SparkSession and a directory of Parquet tables, and returns a DataFrame. Jobs that write output also
take a ``target`` directory, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules
provide equivalent DuckDB queries that the tests use as an independent reference.
"""
