"""Named queries. Each takes a SparkSession and a case directory, and returns a DataFrame.

A case directory contains the Parquet tables in ``threadtrace.schemas.CASE_TABLES``. Queries that
write tables also accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
