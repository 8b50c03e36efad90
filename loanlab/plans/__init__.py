"""Batch jobs. Each takes a SparkSession and the directory of its input tables, and returns a DataFrame.

Jobs that persist output also take ``output_dir``. If it is omitted, they write to a new scratch directory that exists
for the lifetime of the Spark application.
"""
