"""Ready-to-run jobs. Each takes a SparkSession and a data directory and returns its result as a DataFrame.

A job passes the directory's tables to operators and streaming jobs with the default settings. Any output
is written to a new directory under ``spark.checkpoint.dir``. Each module has a companion ``<module>_sql``
with DuckDB reference queries, which define the exact results the tests compare the jobs against.
"""
