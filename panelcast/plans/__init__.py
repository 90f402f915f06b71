"""Batch jobs and reports.

Each takes a SparkSession and the input data directory and returns its result as a DataFrame.
Jobs that write data take their output paths as keyword arguments; an omitted path defaults to a
new directory under ``spark.checkpoint.dir``.
"""
