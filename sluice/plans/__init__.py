"""End-to-end jobs.

Each job takes a SparkSession and the folder holding the input tables
(``<folder>/<table>.parquet``), runs on Spark and returns its result as a
DataFrame.  Jobs that also deliver their result somewhere (files, stores,
databases) write below ``out_dir``, which defaults to a fresh folder under the
session's checkpoint root, and return what they delivered.
"""
