"""Batch jobs. Each takes a SparkSession and the input data directory and returns its result.

Jobs that write files also take ``output_dir``. Where a job can be expressed in SQL, a DuckDB
reference query named after the job is defined next to it, and the tests compare their results.
"""
