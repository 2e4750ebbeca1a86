"""Spark jobs, grouped by dataset.

A job takes a SparkSession and the directory of its input tables, and returns a DataFrame. Jobs that
write take a warehouse directory as a third argument, `output_dir`. They are idempotent: a rerun on
the same directory resumes or repeats the job without creating duplicates. If `output_dir` is
omitted, the job writes to a new directory under `spark.checkpoint.dir`.
"""
