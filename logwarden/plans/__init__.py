"""End-to-end jobs and named queries over a folder of input tables.

Every query function takes ``(spark, tables_dir)``, reads the tables it needs
from ``tables_dir/<name>.parquet`` and returns a DataFrame.
"""
