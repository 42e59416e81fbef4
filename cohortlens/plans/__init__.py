"""Batch jobs.

Each job takes a SparkSession and ``data_dir``, the directory of input tables, and
returns its main result. Jobs that write output also take ``output_dir``, which
defaults to a new subdirectory of ``spark.checkpoint.dir``.

Most modules have a companion ``_sql`` module with an independent reference
implementation in DuckDB SQL. The tests compare its results with Spark's.
"""
